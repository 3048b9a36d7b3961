"""The factor panel: one row per security and month, with forward labels and data quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    last_day,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from factorloom.functions.dates import month_index, shift_months
from factorloom.functions.values import (
    extract_asset_id,
    count_missing,
    finite_or_null,
    number_array,
)
from factorloom.operators.skew import (
    repartition_unless_skewed,
    join_skew_aware,
    latest_per_key,
)
from factorloom.session import materialize

PANEL_KEY = ("security_id", "month_end")
TARGETS = ("ret_score", "ctef")
# Labels are scores from 0 to 100, reported in right-closed bins of this width.
BIN_WIDTH = 10
# 2**14 HyperLogLog registers give a standard error of 0.8% on a distinct count.
SKETCH_BITS = 14


def get_value_columns(df: DataFrame) -> list[str]:
    """Return the factor and target column names: all double columns except the derived ones."""
    return [
        name
        for name, dtype in df.dtypes
        if dtype == "double" and name not in ("label", "norm")
    ]


def _security_history_window() -> WindowSpec:
    """Return a per-security window ordered by month. With one row per month, partitions stay small."""
    return Window.partitionBy("security_id").orderBy("month_end")


def extract_observations(feed: DataFrame) -> DataFrame:
    """Return feed rows with a security ID and a date, keyed by month, with non-finite values set to null."""
    value_cols = get_value_columns(feed)
    valid_df = feed.where((col("security_id") != "") & isnotnull("obs_date"))
    derived_cols = {
        "month_end": last_day("obs_date"),
        "asset_id": extract_asset_id("security_id"),
    }
    cleaned_df = valid_df.withColumns(
        derived_cols | {name: finite_or_null(name) for name in value_cols}
    )
    return cleaned_df.selectExpr(*PANEL_KEY, "asset_id", "row_id", *value_cols)


def find_missing_key_rows(feed: DataFrame) -> DataFrame:
    """Return the feed rows that ``extract_observations`` rejects, with the reason in ``problem``."""
    missing_id = isnull("security_id") | (col("security_id") == "")
    problem = when(missing_id, "no_id").otherwise("no_date")
    return feed.where(missing_id | isnull("obs_date")).withColumn("problem", problem)


def build_clean_panel(feed: DataFrame) -> DataFrame:
    """Deduplicate by security and month, keeping the last delivered row in full, including its nulls."""
    return latest_per_key(extract_observations(feed), PANEL_KEY, ["row_id"])


def histories(feed: DataFrame) -> DataFrame:
    """Build the clean panel, partitioned by security for downstream windows unless that key is skewed."""
    return build_clean_panel(repartition_unless_skewed(feed, ["security_id"]))


def find_key_violations(feed: DataFrame) -> DataFrame:
    """Report rows that ``build_clean_panel`` drops: a missing key, a ``repeat`` of the kept row, or a ``conflict``."""
    df = extract_observations(feed).select(
        *PANEL_KEY, "row_id", number_array(get_value_columns(feed)).alias("numbers")
    )
    key_counts = df.groupBy(*PANEL_KEY).agg(
        F.count("*").alias("n"), F.max("row_id").alias("winner_row_id")
    )
    duplicates_df = materialize(
        join_skew_aware(df, key_counts.where("n > 1"), PANEL_KEY)
    )
    latest_df = duplicates_df.where("row_id = winner_row_id").selectExpr(
        "winner_row_id", "numbers as winning"
    )
    superseded_df = duplicates_df.where("row_id != winner_row_id").join(
        latest_df, "winner_row_id", "left"
    )
    problem = when(col("numbers") == col("winning"), "repeat").otherwise("conflict")
    violations = superseded_df.select(
        "row_id", problem.alias("problem"), "winner_row_id"
    )
    return violations.unionByName(
        find_missing_key_rows(feed).select("row_id", "problem"),
        allowMissingColumns=True,
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Count finite and missing values per value column; ``dropped`` flags columns with no finite values."""
    value_cols = get_value_columns(df)
    counts = df.agg(
        F.count("*").alias("n"),
        *[F.count(finite_or_null(name)).alias(name) for name in value_cols],
    )
    return counts.unpivot("n", value_cols, "column_name", "n_known").selectExpr(
        "column_name", "n_known", "n - n_known as n_missing", "n_known = 0 as dropped"
    )


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop value columns that contain only nulls."""
    value_cols = get_value_columns(df)
    counts = df.selectExpr(*[f"count(`{name}`)" for name in value_cols]).first()
    return df.drop(*[name for name, count in zip(value_cols, counts) if count == 0])


def _build_label_column(target: str, contiguous: bool) -> Column:
    label = lead(target).over(_security_history_window())
    if contiguous:
        return when(
            lead("month_end").over(_security_history_window())
            == shift_months("month_end", 1),
            label,
        )
    return label


def with_label(panel: DataFrame, target: str, contiguous: bool = False) -> DataFrame:
    """Add ``label``, the value of ``target`` in the security's next row.

    That row may be several months later. With ``contiguous`` set, the label is null in that case.
    """
    return panel.withColumn("label", _build_label_column(target, contiguous))


def labelled(panel: DataFrame, target: str, contiguous: bool = False) -> DataFrame:
    """Apply ``with_label`` and drop rows with a null label, which always include a security's last row."""
    return with_label(panel, target, contiguous).where(isnotnull("label"))


def build_forward_labels(
    panel: DataFrame, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Return the labels for ``targets`` in long format, each with its source month."""
    label_month = (
        lead("month_end").over(_security_history_window()).alias("label_month")
    )
    wide_df = panel.select(
        *PANEL_KEY,
        label_month,
        *[_build_label_column(name, False).alias(name) for name in targets],
    )
    labels = wide_df.unpivot(
        [*PANEL_KEY, "label_month"], list(targets), "target", "label"
    ).where("label is not null")
    gap = month_index("label_month") - month_index("month_end")
    return labels.select(
        "target", *PANEL_KEY, "label", "label_month", gap.alias("gap_months")
    )


def backfill(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the security's next non-null value, and count the filled values in ``n_filled``."""
    # A running frame in descending order is linear; an unbounded following frame would be quadratic.
    reverse_window = (
        "partition by security_id order by month_end desc rows unbounded preceding"
    )
    fill_exprs = {
        name: expr(f"last(`{name}`, true) over ({reverse_window})") for name in columns
    }
    filled_df = panel.withColumn("n_filled", count_missing(columns)).withColumns(
        fill_exprs
    )
    return filled_df.withColumn("n_filled", col("n_filled") - count_missing(columns))


def compute_label_histogram(
    labels: DataFrame, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Count ``build_forward_labels`` rows per target in the bins (0, 10] to (90, 100], including empty bins."""
    label = col("label")
    in_range_df = labels.where((label > 0) & (label <= 100))
    bin_no = ceil(ceil(label) / BIN_WIDTH)
    binned_df = in_range_df.select("target", bin_no.alias("bin_no"), lit(1).alias("n"))
    all_bins = labels.sparkSession.range(
        1, 100 // BIN_WIDTH + 1, numPartitions=1
    ).select(
        explode(lit(list(targets))).alias("target"),
        col("id").alias("bin_no"),
        lit(0).alias("n"),
    )
    bin_high = (col("bin_no") * BIN_WIDTH).cast("int")
    edges = (bin_high - BIN_WIDTH).alias("bin_low"), bin_high.alias("bin_high")
    return (
        binned_df.unionByName(all_bins)
        .groupBy("target", *edges)
        .agg(F.sum("n").alias("n"))
    )


def compute_universe_size(observations: DataFrame) -> DataFrame:
    """Count distinct securities and assets per month of ``extract_observations`` output, and number the months."""
    counts = observations.groupBy("month_end").agg(
        count_distinct("security_id").alias("n_securities"),
        count_distinct("asset_id").alias("n_assets"),
    )
    sorted_months = counts.agg(
        sort_array(collect_list(struct(*counts.columns))).alias("months")
    )
    numbered_df = sorted_months.selectExpr(
        "posexplode(months) as (position, month)", "size(months) as n_months"
    )
    return numbered_df.selectExpr(
        "month.month_end",
        "position + 1 as month_no",
        "month.n_securities",
        "month.n_assets",
        "position + 1 = n_months as is_last",
    )


def estimate_universe_size(
    observations: DataFrame, window_months: int = 12
) -> DataFrame:
    """Estimate distinct asset counts per month and over a trailing window of ``window_months``.

    The input is scanned once to build one HLL sketch per month; trailing windows are unions of these sketches.
    """
    sketches = observations.groupBy("month_end").agg(
        hll_sketch_agg("asset_id", SKETCH_BITS).alias("sketch")
    )
    lagged_sketches = sketches.withColumn(
        "age", explode(lit(list(range(window_months))))
    )
    estimates = lagged_sketches.groupBy(
        shift_months("month_end", col("age")).alias("month_end")
    ).agg(
        F.max(when(col("age") == 0, hll_sketch_estimate("sketch"))).alias("n_assets"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias(
            f"n_assets_{window_months}m"
        ),
    )
    return estimates.where(isnotnull("n_assets"))


def pad_missing_columns(
    df: DataFrame, leading_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Select ``leading_cols`` followed by ``value_cols``, adding any missing value columns as nulls."""
    missing_cols = {
        name: lit(None).cast("double") for name in set(value_cols) - set(df.columns)
    }
    return df.withColumns(missing_cols).selectExpr(*leading_cols, *value_cols)
