"""Percentile bucketing and top-row selection within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    rank,
    sort_array,
    struct,
    when,
)

from factorloom.operators.skew import (
    SUM,
    OrderedGroups,
    broadcast_if_small,
    count_rows_per_group,
    find_skewed_groups,
    join_skew_aware,
)
from factorloom.session import materialize

# The portfolio holds stocks above this percentile of their month's forecasts.
CUTOFF = 70
# The relative rank error of an approximate threshold is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def _percentile_bucket(n_lower: Column, n: Column) -> Column:
    """Compute max(1, ceiling(100 * n_lower / (n - 1))) in integer arithmetic; null for a single-value group."""
    ceiling = call_function("div", 100 * n_lower.cast("long") + n - 2, n - 1)
    return when(n > 1, greatest(lit(1), ceiling)).cast("int")


def with_percentile(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``percentile``, from 1 to 100, based on the fraction of the group's other values that are lower.

    Ten distinct values get 1, 12, 23, ... 100, where ``ntile`` would give 1 to 10. Ties share the
    lowest bucket. The percentile is null for null values and for groups with only one non-null value.
    """
    skewed_keys = find_skewed_groups(df, group_cols)
    if skewed_keys is None:
        return with_percentile_in_small_groups(df, group_cols, value_col)
    unskewed_df = with_percentile_in_small_groups(
        df.join(skewed_keys, list(group_cols), "left_anti"), group_cols, value_col
    )
    skewed_df = _with_percentile_in_skewed_groups(
        df.join(skewed_keys, list(group_cols), "left_semi"), group_cols, value_col
    )
    return unskewed_df.unionByName(skewed_df).selectExpr(*df.columns, "percentile")


def with_percentile_in_small_groups(
    df: DataFrame, group_cols: Sequence[str], value_col: Column | str
) -> DataFrame:
    """Compute ``with_percentile`` with a single window, for groups known to fit in one task."""
    window = Window.partitionBy(*group_cols).orderBy(asc_nulls_last(value_col))
    n = count(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked_df = df.withColumns({"_lower": rank().over(window) - 1, "_n": n})
    percentile = when(
        isnotnull(value_col), _percentile_bucket(col("_lower"), col("_n"))
    )
    return ranked_df.withColumn("percentile", percentile).drop("_lower", "_n")


def _with_percentile_in_skewed_groups(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Derive each bucket's lower edge from value counts, then assign rows to buckets by binary search.

    The input rows are not shuffled. The broadcast table has one row of up to 100 edges per skewed group.
    """
    counts = materialize(
        count_rows_per_group(
            df.where(isnotnull(value_col)), [*group_cols, value_col], "_ties"
        )
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("_ties").alias("_n"))
    cumulative_counts = (
        OrderedGroups.of(counts, group_cols, [value_col])
        .running("_up_to", SUM, col("_ties"))
        .rows
    )
    edges = (
        cumulative_counts.join(broadcast(totals), list(group_cols))
        .groupBy(
            *group_cols,
            _percentile_bucket(col("_up_to") - col("_ties"), col("_n")).alias(
                "percentile"
            ),
        )
        .agg(F.min(value_col).alias("lowest"))
        .groupBy(*group_cols)
        .agg(sort_array(collect_list(struct("lowest", "percentile"))).alias("edges"))
        .selectExpr(
            *group_cols, "edges.lowest as _lowest", "edges.percentile as _buckets"
        )
    )
    search_step = (
        f"(at, step) -> if(get(_lowest, at + step) <= `{value_col}`, at + step, at)"
    )
    bucket_idx = expr(f"aggregate(array(64, 32, 16, 8, 4, 2, 1), 0, {search_step})")
    percentile = when(isnotnull(value_col), get("_buckets", bucket_idx))
    joined_df = df.join(broadcast(edges), list(group_cols), "left")
    return joined_df.withColumn("percentile", percentile).drop("_lowest", "_buckets")


def select_top(ranked_df: DataFrame, cutoff: int = CUTOFF) -> DataFrame:
    """Return the rows whose percentile is above ``cutoff``."""
    return ranked_df.where(col("percentile") > cutoff)


def estimate_thresholds(
    df: DataFrame, group_cols: Sequence[str], value_col: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Compute each group's size ``n`` and approximate ``cutoff``-th percentile ``threshold``, without a sort.

    The sketch depends on input order, so the result is materialized to keep downstream reads consistent.
    """
    threshold = percentile_approx(value_col, cutoff / 100, SKETCH_ACCURACY)
    return materialize(
        df.groupBy(*group_cols).agg(count("*").alias("n"), threshold.alias("threshold"))
    )


def select_above_threshold(
    df: DataFrame, thresholds: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the rows strictly above their group's threshold."""
    lookup_df = broadcast_if_small(thresholds.select(*group_cols, "threshold"))
    return (
        join_skew_aware(df, lookup_df, group_cols)
        .where(col(value_col) > col("threshold"))
        .drop("threshold")
    )
