"""PCA-whiten embeddings: centre them, project them onto their principal components, and scale to unit variance.

Embeddings tend to cluster around one direction, which inflates pairwise similarity; whitening corrects this.
Each task sums the outer products of its centred vectors and Spark aggregates the partial sums, so only one
covariance matrix is collected to the driver. ``spectrum`` finds its leading components, and applying them
needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    size,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from factorloom.llm.ragged import RaggedArray
from factorloom.llm.spectrum import leading_eigenpairs
from factorloom.operators.blocks import stack_arrays
from factorloom.session import run_concurrently, materialize


def _embedding_column() -> Column:
    return col("embedding").cast("array<double>")


def _is_valid_vector() -> Column:
    """Return whether the vector is non-empty and all its elements are finite. Spark orders NaN above infinity."""
    has_no_null_or_neg_inf = array_contains(_embedding_column(), -math.inf).eqNullSafe(
        False
    )
    return has_no_null_or_neg_inf & coalesce(
        array_max(_embedding_column()) < math.inf, lit(False)
    )


def _aggregate_by_dimension(vectors: DataFrame, agg_expr: Column) -> list:
    """Aggregate ``value`` per dimension and collect the results in dimension order."""
    exploded_df = vectors.select(posexplode("embedding").alias("dimension", "value"))
    return [
        value
        for _, value in sorted(exploded_df.groupBy("dimension").agg(agg_expr).collect())
    ]


def _moments(
    vectors: DataFrame, centre: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and population covariance (divisor n) of the vectors after centring them with ``centre``."""

    def sum_outer_products(batches):
        gram = 0
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(batch.num_rows), centre(stack_arrays(batch[0]))]
            )
            gram = gram + augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.arange(np.size(gram)), "product": np.ravel(gram).astype(float)}
        )

    partial_sums_df = vectors.select(_embedding_column()).mapInArrow(
        sum_outer_products, "cell long, product double"
    )
    sums = (
        partial_sums_df.groupBy("cell")
        .sum("product")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
    )
    means = sums.reshape(math.isqrt(len(sums)), -1) / sums[0]
    return means[0, 1:], means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])


@dataclass(frozen=True)
class Whitening:
    """Principal ``components`` (one per row) of ``n_vectors`` vectors, their ``variances`` and ``explained`` ratios.

    Values are divided by ``unit``, a power of two, so that squaring cannot overflow. The mean is stored as
    ``origin`` plus ``residue`` to preserve precision when vectors are far from zero.
    """

    n_vectors: int
    unit: float
    origin: np.ndarray
    residue: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, n_components: int = 16) -> Whitening:
        """Fit on the ``embedding`` column, including duplicates. The input is scanned three times.

        Vectors are ignored if they are null or empty, contain a null or non-finite element, or differ from the most
        common length (the longest on ties). Zero-variance directions are dropped, so fewer than two distinct
        vectors yield no components.
        """
        if n_components < 1:
            raise ValueError("At least one component is needed")
        valid_df = vectors.where(_is_valid_vector()).select(
            _embedding_column().alias("embedding")
        )
        max_abs = F.max(greatest(array_max("embedding"), -array_min("embedding")))
        length_stats_df = valid_df.groupBy(size("embedding").alias("width")).agg(
            count("*").alias("n"), max_abs
        )
        n_dims, n_vectors, max_abs = length_stats_df.orderBy(
            desc("n"), desc("width")
        ).first() or (0, 0, 0)
        if not n_vectors:
            return cls(
                0,
                1.0,
                np.empty(0),
                np.empty(0),
                np.empty((0, 0)),
                np.empty(0),
                np.empty(0),
            )

        valid_df = valid_df.where(size("embedding") == n_dims)
        scale = math.ldexp(0.5, math.frexp(max_abs)[1])
        approx_mean = np.array(
            _aggregate_by_dimension(valid_df, avg(col("value") / scale))
        )
        residual_mean, covariance = _moments(
            valid_df, lambda block: block / scale - approx_mean
        )
        variances, components = leading_eigenpairs(covariance, n_components)
        return cls(
            n_vectors,
            scale,
            approx_mean,
            residual_mean,
            components,
            variances,
            variances / np.trace(covariance),
        )

    def applies(self) -> Column:
        """Return whether a row's vector is valid and has the fitted dimensionality."""
        return _is_valid_vector() & (size("embedding") == len(self.origin))

    def apply(self, block: np.ndarray) -> np.ndarray:
        return (
            (block / self.unit - self.origin - self.residue)
            @ self.components.T
            / np.sqrt(self.variances)
        )


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add a ``whitened`` column with one value per component, or null if the vector is invalid or the wrong length.

    Each row is whitened independently of other rows and of its id. An existing ``whitened`` column is replaced.
    """

    def project(embeddings: pa.Array) -> pa.Array:
        is_valid = embeddings.is_valid().to_numpy(zero_copy_only=False)
        whitened = model.apply(
            RaggedArray.from_lists(embeddings).values.reshape(
                is_valid.sum(), len(model.origin)
            )
        )
        offsets = np.append(0, np.cumsum(is_valid)) * len(model.components)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), whitened.ravel(), mask=embeddings.is_null()
        )

    return vectors.withColumn(
        "whitened",
        arrow_udf(project, "array<double>")(when(model.applies(), _embedding_column())),
    )


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix, or 0 if empty.

    On the training vectors this checks numerical accuracy. On new vectors it measures drift.
    """
    with np.errstate(invalid="ignore"):
        _, covariance = _moments(vectors.where(model.applies()), model.apply)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def whitening_report(vectors: DataFrame, n_components: int = 16) -> DataFrame:
    """Whiten quantised (integer) embeddings with a model fitted on the deduplicated vectors.

    Returns one row per valid input row and 1-based ``component``, with ``vec_id``, the fitted vector count ``n``,
    the ``whitened`` value, the ``explained`` variance ratio and the model's ``identity_error``. ``deviation`` is the
    row's exact squared distance from the mean times n squared, or null on 64-bit overflow. Duplicate rows and null
    ids are kept, other columns are dropped, and zero-variance input produces no rows.
    """
    vectors = vectors.select("vec_id", col("embedding").cast("array<long>")).where(
        _is_valid_vector()
    )
    distinct_df = materialize(vectors.select("embedding").distinct())
    model = Whitening.fit(distinct_df, n_components)
    actions = [
        lambda: _aggregate_by_dimension(
            distinct_df.where(model.applies()), try_sum("value")
        ),
        lambda: identity_error(distinct_df, model),
    ]
    sums, error = run_concurrently(vectors.sparkSession, actions)

    n = lit(model.n_vectors).cast("long")
    sums = lit(sums).cast("array<long>")
    scaled_diffs = zip_with(
        "embedding",
        sums,
        lambda value, total: try_subtract(try_multiply(n, value), total),
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    whitened_df = whiten(vectors.where(model.applies()), model).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    component_index = explode(
        lit(np.arange(len(model.components), dtype=np.int32))
    ).alias("at")
    return whitened_df.select("*", component_index).select(
        "vec_id",
        (col("at") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        get("whitened", "at").alias("whitened"),
        get(lit(model.explained), "at").alias("explained"),
        lit(error).alias("identity_error"),
    )
