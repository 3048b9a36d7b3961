"""Skew-aware joins, top-k selection and running aggregates.

A plain window sends an entire group to one task. That is safe when the calendar bounds the group size,
as with one row per month. In all other cases, the operators in this package use this module.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    octet_length,
    product,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from factorloom.session import (
    block_rows,
    get_broadcast_threshold,
    materialize,
    get_shuffle_partitions,
)

GROUP_SIZE_COL = "_group_rows"
SLICE_COL = "_slice"
UNSLICED = -1
# Slices are hash-partitioned; several per partition balance the load despite hash collisions.
SLICES_PER_PARTITION = 4


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered in ``rank_col``.

    Spark applies the limit both before and after the shuffle, so skewed groups are reduced map-side.
    """
    ranked_df = df.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
    )
    return ranked_df.where(col(rank_col) <= k)


def sample_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    sample_key: Column,
    k: int,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Sample up to ``k`` rows per group by lowest ``sample_key`` (uniform from 0 to 1), numbered in ``rank``.

    Rows are prefiltered using group sizes, so the shuffle moves not many more than ``k`` rows per group,
    regardless of the task count. Pass an existing ``count_rows_per_group`` result as ``sizes`` to reuse it.
    """
    if sizes is None:
        sizes = broadcast_if_small(materialize(count_rows_per_group(df, group_cols)))
    candidates = join_skew_aware(df, sizes, group_cols).where(
        sample_key * col(GROUP_SIZE_COL) < k + 6 * k**0.5 + 10
    )
    return top_per_group(candidates.drop(GROUP_SIZE_COL), group_cols, [sample_key], k)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the full row with the highest ``order_cols`` values."""
    return top_per_group(
        df, key_cols, [desc(name) for name in order_cols], 1, "_rank"
    ).drop("_rank")


def join_skew_aware(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table of any size in a way that lets Spark split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is
    not the case when ``lookup_df`` was just aggregated on the join key. The extra hash key forces the join
    to use its own shuffle, and costs nothing when Spark finds ``lookup_df`` small enough to broadcast.
    """
    df, lookup_df = (
        side.withColumn("_key_hash", xxhash64(*join_keys)) for side in (df, lookup_df)
    )
    return df.join(lookup_df, [*join_keys, "_key_hash"], how).drop("_key_hash")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the table's size, measured as JSON, is within the session's broadcast threshold."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a table that is usually small, and add a broadcast hint if it fits the threshold.

    Adding the hint before the join is planned avoids shuffling the other side.
    """
    return broadcast(df) if fits_broadcast(df) else df


def count_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], output_col: str = GROUP_SIZE_COL
) -> DataFrame:
    return df.groupBy(*group_cols).agg(count("*").alias(output_col))


def find_skewed_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame | None:
    """Return the keys of groups larger than both a block and an average shuffle partition, or None.

    There are fewer such groups than shuffle partitions, so the result is always safe to broadcast.
    """
    spark = df.sparkSession
    sizes = count_rows_per_group(df, group_cols)
    max_size, total_rows = sizes.agg(
        F.max(GROUP_SIZE_COL), F.sum(GROUP_SIZE_COL)
    ).first()
    skew_threshold = max(
        block_rows(spark), (total_rows or 0) // get_shuffle_partitions(spark)
    )
    if (max_size or 0) <= skew_threshold:
        return None
    return broadcast(materialize(sizes.where(col(GROUP_SIZE_COL) > skew_threshold)))


def repartition_unless_skewed(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Repartition by ``group_cols`` so later windows on them share one shuffle, unless a group is skewed."""
    return (
        df.repartition(*group_cols)
        if find_skewed_groups(df, group_cols) is None
        else df
    )


class Accumulator(NamedTuple):
    """An aggregate that ignores nulls, and a null-safe function to combine two partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = Accumulator(F.sum, lambda a, b: coalesce(a + b, a, b))
PRODUCT = Accumulator(product, lambda a, b: coalesce(a * b, a, b))
MAX = Accumulator(F.max, greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows that support skew-aware running aggregates.

    Skewed groups are range-partitioned into consecutive slices. Each slice is aggregated independently
    and then combined with the aggregate of the preceding slices.
    """

    sliced_rows: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    has_slices: bool

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> OrderedGroups:
        """Build from groups of any size. ``order_cols`` must uniquely identify each row within a group."""
        unsliced_df = df.withColumn(SLICE_COL, lit(UNSLICED))
        skewed_keys = find_skewed_groups(df, group_cols)
        if skewed_keys is None:
            return cls(unsliced_df, group_cols, order_cols, has_slices=False)
        n_slices = SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        skewed_df = df.join(
            skewed_keys, list(group_cols), "left_semi"
        ).repartitionByRange(n_slices, *group_cols, *order_cols)
        # Range boundaries are sampled, so materialize the slices to keep them consistent across both reads.
        sliced_df = materialize(skewed_df.withColumn(SLICE_COL, spark_partition_id()))
        return cls(
            sliced_df.unionByName(
                unsliced_df.join(skewed_keys, list(group_cols), "left_anti")
            ),
            group_cols,
            order_cols,
            has_slices=True,
        )

    @classmethod
    def monthly(cls, df: DataFrame, group_cols: Sequence[str]) -> OrderedGroups:
        """Build from groups with one row per ``month_end``, which are small enough to need no slicing."""
        return cls(
            df.withColumn(SLICE_COL, lit(UNSLICED)),
            group_cols,
            ["month_end"],
            has_slices=False,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced_rows.drop(SLICE_COL)

    @property
    def slice_window(self) -> WindowSpec:
        return Window.partitionBy(
            *self.by, *([SLICE_COL] if self.has_slices else [])
        ).orderBy(*self.order)

    def with_column(self, output_col: str, value: Column) -> OrderedGroups:
        return replace(self, sliced_rows=self.sliced_rows.withColumn(output_col, value))

    def running(
        self, output_col: str, accumulator: Accumulator, value: Column
    ) -> OrderedGroups:
        """Add ``output_col``, the running aggregate of ``value`` within each group, including the current row."""
        running_window = self.slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self.sliced_rows.withColumn(
            output_col, accumulator.aggregate(value).over(running_window)
        )
        if self.has_slices:
            df = df.join(
                broadcast(self._carried(accumulator, value)),
                [*self.by, SLICE_COL],
                "left",
            )
            df = df.withColumn(
                output_col, accumulator.combine(col("_carried"), col(output_col))
            )
        return replace(self, sliced_rows=df.drop("_carried"))

    def _carried(self, accumulator: Accumulator, value: Column) -> DataFrame:
        """Aggregate the slices preceding each slice: at most one row per range partition plus one per skewed group."""
        sliced_df = self.sliced_rows.where(col(SLICE_COL) != UNSLICED)
        totals = sliced_df.groupBy(*self.by, SLICE_COL).agg(
            accumulator.aggregate(value).alias("_carried")
        )
        preceding_window = (
            Window.partitionBy(*self.by)
            .orderBy(SLICE_COL)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return totals.withColumn(
            "_carried", accumulator.aggregate(col("_carried")).over(preceding_window)
        )
