"""Mix sources to target weights by systematic sampling.

All documents in a source have the same expected number of copies: the source's target divided by its
size. A random offset is added to the cumulative sum of these expectations, and each document is emitted
once per integer in its interval of that sum. Documents are sorted by size, so a source misses its target
by less than its largest document. The sum is computed over range partitions, so it handles any amount of
source skew and any number of sources.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from factorloom.llm.documents import WORD_PATTERN, row_key, sanitized_text
from factorloom.llm.facts import join_document_attributes
from factorloom.operators.skew import broadcast_if_small, join_skew_aware
from factorloom.session import materialize

# Null-safe join key that also sorts sources by code point, nulls last.
SOURCE_KEY = ["unnamed", "name"]
OFFSET_STEPS = 2**20


@dataclass(frozen=True)
class Mixture:
    """Configuration that determines each source's target word count.

    ``weights`` maps source names (None for the null source) to weights; unlisted sources get 0. A
    sequence is instead assigned round-robin to the sources sorted by name, nulls last. ``budget`` times
    the total word count is allocated by weight. Each target is capped at ``max_repeats`` times its
    source's size, and the excess is redistributed among the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 2.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in [*weights, self.budget, self.max_repeats]
        ):
            raise ValueError(
                "A mixture needs weights, and all its numbers must be finite and not negative"
            )


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each of ``values``. ``order_by`` must uniquely identify rows."""
    # Range bounds are sampled, so materialize the partitions before reading them twice.
    partitioned_df = df.withColumns(values).repartitionByRange(*order_by)
    materialized_df = materialize(
        partitioned_df.withColumn("slice", spark_partition_id())
    )

    def sum_preceding(name, window):
        return coalesce(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    totals_df = materialized_df.groupBy("slice").agg(
        *[F.sum(name).alias(name) for name in values]
    )
    partition_offsets = struct(
        *[sum_preceding(name, Window.orderBy("slice")).alias(name) for name in values]
    )
    joined_df = materialized_df.join(
        broadcast(totals_df.select("slice", partition_offsets.alias("carried"))),
        "slice",
    )
    partition_window = Window.partitionBy("slice").orderBy(*order_by)
    summed_df = joined_df.withColumns(
        {
            name: col("carried")[name] + sum_preceding(name, partition_window)
            for name in values
        }
    )
    return summed_df.drop("slice", "carried")


def _with_weights(sources_df: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if not isinstance(weights, Mapping):
        ranked_df = with_prefix_sums(sources_df, SOURCE_KEY, rank=lit(1))
        weight_index = (col("rank") % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_index]
        ).drop("rank")
    weight_map = {
        name: float(weight) for name, weight in weights.items() if name is not None
    } or {"": 0.0}
    mapped_weight = try_element_at(
        map_from_arrays(lit(list(weight_map)), lit(list(weight_map.values()))), "name"
    )
    weight = when(col("unnamed"), float(weights.get(None, 0))).otherwise(
        coalesce(mapped_weight, lit(0.0))
    )
    return sources_df.withColumn("weight", weight)


def _with_targets(sources_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate each source's ``target`` in proportion to its weight, up to its cap (water-filling)."""
    cap = col("source_size") * float(mixture.max_repeats)
    weighted_df = materialize(_with_weights(sources_df, mixture.weights))
    total_words, total_weight = weighted_df.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    saturation_df = weighted_df.where("weight > 0").withColumn(
        "full_at", cap / col("weight")
    )
    saturation_df = with_prefix_sums(
        saturation_df,
        ["full_at", *SOURCE_KEY],
        full_words=cap,
        full_weight=col("weight"),
    )
    # Treating too few or too many sources as capped underestimates the words per unit weight, so take the maximum.
    remaining_words = lit(mixture.budget * (total_words or 0)) - col("full_words")
    words_per_weight = saturation_df.agg(
        F.max(try_divide(remaining_words, lit(total_weight) - col("full_weight")))
    ).first()[0]
    return weighted_df.withColumn(
        "target", least(cap, col("weight") * (words_per_weight or 0.0))
    ).drop("weight")


def _row_key() -> Column:
    return row_key("doc_id", "source", "text")


def _sample_copies(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each distinct row with its sampled ``copies`` and its input count, ``n_rows``."""
    doc_sizes_df = docs.select(
        _row_key().alias("row"),
        "doc_id",
        isnull("source").alias("unnamed"),
        coalesce(col("source").cast("string"), lit("")).alias("name"),
        regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    distinct_df = doc_sizes_df.groupBy(doc_sizes_df.columns).agg(
        count("*").alias("n_rows"), F.sum("size").alias("words")
    )
    distinct_df = distinct_df.withColumn("lot", xxhash64("row", lit(mixture.seed)))
    distinct_df = materialize(
        with_prefix_sums(
            distinct_df, [*SOURCE_KEY, "words", "lot", "row"], place=lit(1)
        )
    )
    sources_df = distinct_df.groupBy(SOURCE_KEY).agg(
        F.sum("words").alias("source_size"), F.min("place").alias("first")
    )
    distinct_df = join_skew_aware(
        distinct_df, broadcast_if_small(_with_targets(sources_df, mixture)), SOURCE_KEY
    )

    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    offset = (
        pmod(xxhash64(*SOURCE_KEY, lit(mixture.seed)), lit(OFFSET_STEPS)) / OFFSET_STEPS
    )
    rank_in_source = col("place") - col("first")
    n_copies = floor(offset + sampling_rate * (rank_in_source + 1)) - floor(
        offset + sampling_rate * rank_in_source
    )
    # Cap the count, since floating-point error could add an extra copy at high ranks in a very large source.
    return distinct_df.withColumn(
        "copies", least(n_copies, lit(math.ceil(mixture.max_repeats))).cast("int")
    )


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the sampling plan for each row, using only ``doc_id``, ``source`` and ``text``.

    The output has ``doc_id``, ``source``, ``size`` (word count; 0 for a null text), ``source_size``, the
    source's ``target``, ``copies`` and ``taken`` (words across all copies). Null is treated as a regular
    source, and sources without words contribute nothing. Size ties are broken by a seeded hash, so reruns
    are deterministic. Rows identical in all three columns are each counted, but are sampled as a single
    document of their combined size.
    """
    sampled_df = _sample_copies(docs, mixture).withColumn(
        "repeat", explode(sequence(lit(1), "n_rows"))
    )
    source = when(~col("unnamed"), col("name")).alias("source")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return sampled_df.select(
        "doc_id", source, "size", "source_size", "target", "copies", sampled_words
    )


def mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated according to its ``copies`` in ``plan_mix``."""
    copies_df = materialize(
        _sample_copies(docs, mixture).where("copies > 0").select("row", "copies")
    )
    sampled_df = join_document_attributes(docs, _row_key(), copies_df, "inner")
    return sampled_df.select("doc", explode(sequence(lit(1), "copies"))).select("doc.*")
