"""Fit least-squares models for many overlapping folds in a single pass over the data, and score with them.

A distributed QR decomposition (TSQR) reduces each month's rows to a small R factor with the same cross
products (Demmel, Grigori, Hoemmen and Langou, 2012). Each fold then stacks the R factors of its months.
This costs about as much as summing cross products but does not square the condition number, so linearly
dependent features and perfect fits can be distinguished from merely ill-conditioned problems.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from factorloom.functions.values import (
    finite_or_null,
    name_array,
    number_array,
    sum_terms,
)
from factorloom.operators.blocks import columns_to_matrix, stack_arrays
from factorloom.operators.folds import (
    filter_to_training_months,
    get_test_rows,
    get_training_rows,
)
from factorloom.operators.panel import get_value_columns
from factorloom.operators.skew import broadcast_if_small, join_skew_aware
from factorloom.session import materialize

INTERCEPT = "const"
# Singular values below this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-12
R_FACTOR_SCHEMA = "month_end date, triangle array<double>"


def _compute_monthly_r_factors(
    batches: Iterable[tuple[pa.Array, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Reduce batches of (months, rows) to one square upper-triangular R factor per month."""
    r_factors = {}
    for months, rows in batches:
        months = months.to_numpy(zero_copy_only=False)
        n_cols = rows.shape[-1]
        order = np.argsort(months, kind="stable")
        unique_months, starts = np.unique(months[order], return_index=True)
        for month, block in zip(
            unique_months.tolist(), np.split(rows[order], starts[1:])
        ):
            previous_r = r_factors.get(month, np.zeros((n_cols, n_cols)))
            r_factors[month] = np.linalg.qr(
                np.vstack([previous_r, block.reshape(-1, n_cols)]), mode="r"
            )
    if r_factors:
        flattened = [r_factor.ravel() for r_factor in r_factors.values()]
        yield pa.record_batch({"month_end": list(r_factors), "triangle": flattened})


def with_condensed_rows(
    rows: DataFrame, folds: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the folds that have training rows, with their stacked monthly R factors as ``condensed``.

    The R factors can replace the training rows in any least-squares fit. They are flattened into one
    row-major array, with the columns ordered as intercept, features, label.
    """
    columns = [INTERCEPT, *features, "label"]

    def compute_partial_factors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _compute_monthly_r_factors(
            (batch["month_end"], columns_to_matrix(batch, columns)) for batch in batches
        )

    def merge_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = (-1, len(columns), len(columns))
        return _compute_monthly_r_factors(
            (b["month_end"], stack_arrays(b["triangle"]).reshape(shape))
            for b in batches
        )

    design_df = filter_to_training_months(rows, folds).withColumn(INTERCEPT, lit(1.0))
    partial_factors = design_df.selectExpr("month_end", *columns).mapInArrow(
        compute_partial_factors, R_FACTOR_SCHEMA
    )
    monthly_factors = partial_factors.repartition("month_end").mapInArrow(
        merge_factors, R_FACTOR_SCHEMA
    )
    stacked_factors = flatten(collect_list("triangle")).alias("condensed")
    return (
        get_training_rows(monthly_factors, folds)
        .groupBy(*folds.columns)
        .agg(stacked_factors)
    )


def fit_linear(rows: DataFrame, folds: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a linear model without an intercept for each fold with training rows, adding ``features`` and ``coefs``.

    If the solution is not unique, the minimum-norm one is used. If ``folds`` has a ``chosen`` array of feature
    names, each fold uses only those features and sets the other coefficients to zero.
    """

    def solve_fold(
        r_factors: pa.ListScalar, selected_features: list[str]
    ) -> np.ndarray:
        matrix = r_factors.values.to_numpy().reshape(-1, len(features) + 2)
        is_selected = np.isin(features, selected_features)
        coefs = np.zeros(len(features))
        coefs[is_selected] = np.linalg.lstsq(
            matrix[:, 1:-1][:, is_selected], matrix[:, -1], rcond=RANK_TOLERANCE
        )[0]
        return coefs

    @arrow_udf("array<double>")
    def solve_folds_udf(r_factors: pa.Array, selected_features: pa.Array) -> pa.Array:
        return pa.array(
            map(solve_fold, r_factors, selected_features.to_pylist()),
            pa.list_(pa.float64()),
        )

    feature_names = name_array(features)
    coefs = solve_folds_udf(
        "condensed", "chosen" if "chosen" in folds.columns else feature_names
    )
    models = with_condensed_rows(rows, folds, features).withColumns(
        {"features": feature_names, "coefs": coefs}
    )
    return materialize(models.drop("condensed", "chosen"))


def weighted_sum(features: Sequence[str]) -> Column:
    """Return the dot product of a row's features and its ``coefs`` array."""
    return sum_terms(
        f"`{name}` * coefs[{position}]" for position, name in enumerate(features)
    ).cast("double")


def predict_linear(
    rows: DataFrame, models: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the test rows of each fitted fold with a ``prediction`` column."""
    test_df = get_test_rows(rows, models.drop("features"))
    return test_df.withColumn("prediction", weighted_sum(features)).drop("coefs")


def forecast_linear(
    rows: DataFrame, folds: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Fit a linear model for each fold and score the fold's test month."""
    return predict_linear(rows, fit_linear(rows, folds, features), features)


def explode_coefficients(models: DataFrame) -> DataFrame:
    """Convert fitted models to long format: one row per fold and ``feature``, with its ``coef``."""
    terms = inline(arrays_zip("features", "coefs")).alias("feature", "coef")
    return models.select("*", terms).drop("features", "coefs")


def with_rolling_mean(terms: DataFrame, n_models: int = 12) -> DataFrame:
    """Add the rolling mean of each feature's ``coef`` over up to ``n_models`` models, assuming one per test month."""
    window = (
        Window.partitionBy("feature").orderBy("test_month").rowsBetween(1 - n_models, 0)
    )
    rolling_cols = {
        "n_models": count("*").over(window).cast("int"),
        "rolling_mean": avg("coef").over(window),
    }
    return terms.withColumns(rolling_cols)


def score_with_stored_models(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Score each row of a batch or streaming DataFrame with every stored model for its month.

    ``terms`` has one row per ``model_name``, ``model_month`` and ``feature``, with its ``coef``.
    ``n_missing`` counts the terms that cannot be evaluated; any such term makes ``prediction`` null.
    """
    feature_names = get_value_columns(rows)
    index = array_position(name_array(feature_names), col("feature")).cast("int") - 1
    is_valid = (index >= 0) & finite_or_null("coef").isNotNull()
    models = terms.groupBy("model_name", col("model_month").alias("month_end")).agg(
        sort_array(
            collect_list(when(is_valid, struct(index.alias("index"), "coef")))
        ).alias("terms"),
        count_if(~is_valid).cast("int").alias("n_unusable"),
    )
    dot_product_sql = (
        "aggregate(terms, 0d, (sum, term) -> sum + term.coef * point[term.index])"
    )
    null_count_sql = "size(filter(terms, term -> point[term.index] is null))"
    features_df = rows.withColumn("point", number_array(feature_names))
    return (
        join_skew_aware(
            features_df, broadcast_if_small(materialize(models)), ["month_end"]
        )
        .withColumn("prediction", expr(f"if(n_unusable = 0, {dot_product_sql}, null)"))
        .withColumn(
            "n_missing",
            expr(f"if(prediction is null, n_unusable + {null_count_sql}, 0)"),
        )
        .drop("point", "terms", "n_unusable")
    )
