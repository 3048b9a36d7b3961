"""Build equally weighted holdings from picks and compute their realised returns.

Holdings have one row per owner, ``month_end`` and ``asset_id``. The owner (a portfolio or a
strategy) is identified by the columns in ``by``. Returns have ``asset_id``, ``month_end`` and ``ret``.
An asset can have any number of return rows per month; they are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    last_day,
    when,
    zeroifnull,
)

from factorloom.functions.dates import shift_months
from factorloom.functions.values import finite_or_null
from factorloom.operators.performance import with_monthly_growth
from factorloom.operators.skew import count_rows_per_group, join_skew_aware

ASSET_MONTH_KEY = ("asset_id", "month_end")


def explode_pick_lists(pick_lists: DataFrame) -> DataFrame:
    """Explode pick lists that have a date into one row per non-empty asset ID, keeping duplicates."""
    dated_lists = pick_lists.where(isnotnull("pick_date")).withColumn(
        "month_end", last_day("pick_date")
    )
    picks = dated_lists.select(
        "portfolio_id", "month_end", explode("asset_ids").alias("asset_id")
    )
    return picks.where(col("asset_id") != "")


def deduplicate_holdings(picks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collapse duplicate picks and multiple share lines of an asset into one holding per owner and month."""
    return picks.select(*by, "month_end", "asset_id").distinct()


def with_equal_weights(holdings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``n_held`` (the number of holdings per owner and month) and ``weight`` (``1 / n_held``)."""
    group_keys = [*by, "month_end"]
    with_counts = join_skew_aware(
        holdings,
        count_rows_per_group(holdings, group_keys, "n_held"),
        group_keys,
        "left",
    )
    return with_counts.withColumn("weight", 1 / col("n_held"))


def filter_to_held_assets(df: DataFrame, picks: DataFrame) -> DataFrame:
    """Keep the rows whose asset is held by any owner in that month."""
    return join_skew_aware(
        df, picks.select(*ASSET_MONTH_KEY).distinct(), ASSET_MONTH_KEY, "left_semi"
    )


def clean_asset_returns(asset_returns: DataFrame) -> DataFrame:
    """Drop rows with a null asset or date, key the rest by month end, and replace non-finite returns with null."""
    valid_df = asset_returns.where(isnotnull("asset_id") & isnotnull("ret_date"))
    return valid_df.select(
        "asset_id",
        last_day("ret_date").alias("month_end"),
        finite_or_null("ret").alias("ret"),
    )


def attach_returns(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Join holdings to returns on asset and month, producing one row per holding and matching return row."""
    return join_skew_aware(
        holdings, returns.select(*ASSET_MONTH_KEY, "ret"), ASSET_MONTH_KEY
    )


def with_return_totals(
    holdings: DataFrame, returns: DataFrame, return_lag: Column | int = 0
) -> DataFrame:
    """Add each holding's return aggregates for ``return_lag`` months later, or nulls if no return row matches.

    ``n_rows`` counts the return rows. ``n_returns`` and ``total`` are the count and sum of the non-null returns,
    and ``same_ret`` is their value if all are equal. Returns are aggregated before the join so that duplicate
    keys cannot fan out the holdings.
    """
    totals = returns.groupBy("asset_id", col("month_end").alias("return_month")).agg(
        count("*").alias("n_rows"),
        count("ret").alias("n_returns"),
        F.sum("ret").alias("total"),
        when(F.min("ret") == F.max("ret"), F.min("ret")).alias("same_ret"),
    )
    shifted_holdings = holdings.withColumn(
        "return_month", shift_months("month_end", return_lag)
    )
    return join_skew_aware(
        shifted_holdings, totals, ["asset_id", "return_month"], "left"
    ).drop("return_month")


def mean_return(condition: str = "true") -> Column:
    """Build an aggregate for the mean return of the ``with_return_totals`` rows that match a SQL ``condition``."""
    return expr(
        f"try_divide(sum(total) filter (where {condition}), sum(n_returns) filter (where {condition}))"
    )


def compute_monthly_results(
    holdings: DataFrame,
    returns: DataFrame,
    by: Sequence[str],
    return_lag: Column | int = 0,
) -> DataFrame:
    """Compute ``n_held``, ``matched``, ``n_returns``, ``total`` and ``ret`` per owner and month with holdings.

    Holdings without a return are excluded from the mean, which reweights the rest.
    """
    return (
        with_return_totals(holdings, returns, return_lag)
        .groupBy(*by, "month_end")
        .agg(
            count("*").alias("n_held"),
            (count("n_rows") > 0).alias("matched"),
            zeroifnull(F.sum("n_returns")).alias("n_returns"),
            zeroifnull(F.sum("total")).alias("total"),
            mean_return().alias("ret"),
        )
    )


def backtest(
    holdings: DataFrame,
    returns: DataFrame,
    by: Sequence[str],
    return_lag: Column | int = 0,
) -> DataFrame:
    """Return monthly results and the cumulative ``growth`` of one unit, for months with a matching return row."""
    monthly_results = compute_monthly_results(holdings, returns, by, return_lag).where(
        "matched"
    )
    return with_monthly_growth(monthly_results, by).select(
        *by, "month_end", "n_held", "n_returns", "ret", "growth"
    )


def compute_return_coverage(df: DataFrame, returns: DataFrame) -> DataFrame:
    """Count, per month, the assets in ``df`` with a valid return, only null returns, no return row, or multiple rows."""
    return (
        with_return_totals(deduplicate_holdings(df, []), returns)
        .groupBy("month_end")
        .agg(
            count("*").alias("n_assets"),
            count_if(col("n_returns") > 0).alias("n_priced"),
            count_if(col("n_returns") == 0).alias("n_null"),
            count_if(isnull("n_rows")).alias("n_absent"),
            count_if(col("n_rows") > 1).alias("n_repeated"),
        )
    )
