"""Model-agnostic forecast evaluation: error metrics and returns of forecast-ranked portfolios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    isnotnull,
    last_day,
    least,
    lit,
    product,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from factorloom.functions.values import extract_asset_id, finite_or_null
from factorloom.operators import holdings

SWEEP_CUTOFFS = (50, 60, 70, 80, 90)


def clean_scores(model_scores: DataFrame) -> DataFrame:
    """Drop rows missing a security ID or date, add month and asset keys, and set non-finite values to null."""
    valid_df = model_scores.where(isnotnull("score_date") & (col("security_id") != ""))
    key_columns = {
        "month_end": last_day("score_date"),
        "asset_id": extract_asset_id("security_id"),
    }
    return valid_df.withColumns(
        key_columns | {name: finite_or_null(name) for name in ("score", "outcome")}
    )


def _has_multiple_values(col_name: str) -> Column:
    """Check for at least two distinct values in a group. Variance could be positive from rounding error alone."""
    return F.min(col_name) < F.max(col_name)


def compute_error_metrics(
    df: DataFrame,
    by: Sequence[str],
    actual_col: str,
    forecast_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``n``, ``mae``, ``mse``, ``r2`` and any ``extra_aggs`` per group, on batch or streaming input.

    Rows with a null actual or forecast are ignored. ``r2`` is null when all actual values are equal.
    """
    error = col(actual_col) - col(forecast_col)
    mse = avg(error * error)
    return (
        df.where(isnotnull(actual_col) & isnotnull(forecast_col))
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            avg(F.abs(error)).alias("mae"),
            mse.alias("mse"),
            when(
                _has_multiple_values(actual_col),
                1 - try_divide(mse, var_pop(actual_col)),
            ).alias("r2"),
            *extra_aggs,
        )
    )


def sweep_cutoffs(
    ranked_df: DataFrame,
    returns: DataFrame,
    by: Sequence[str],
    cutoffs: Sequence[int] = SWEEP_CUTOFFS,
) -> DataFrame:
    """Summarize portfolio performance per group and percentile cutoff, joining to the returns only once."""
    candidates = ranked_df.where(col("percentile") > min(cutoffs))
    assets = candidates.groupBy(*by, "month_end", "asset_id").agg(
        F.max("percentile").alias("percentile")
    )
    monthly_returns = (
        holdings.with_return_totals(assets, returns)
        .withColumn("cutoff", explode(lit(list(cutoffs))))
        .where(col("percentile") > col("cutoff"))
        .groupBy(*by, "cutoff", "month_end")
        .agg(count("*").alias("n_held"), holdings.mean_return().alias("ret"))
    )
    return (
        monthly_returns.where(col("ret") >= -1)
        .groupBy(*by, "cutoff")
        .agg(
            count("*").alias("n_months"),
            avg("n_held").alias("mean_held"),
            avg("ret").alias("mean_ret"),
            product(1 + col("ret")).alias("final_growth"),
        )
    )


def compute_decile_returns(
    ranked_df: DataFrame, returns: DataFrame, by: Sequence[str], return_lag: int = 1
) -> DataFrame:
    """Compute the mean monthly return per group and forecast decile."""
    decile = ceil(col("percentile") / 10).cast("int")
    deciles = ranked_df.where(isnotnull("percentile")).withColumn("decile", decile)
    group_cols = [*by, "decile"]
    monthly_returns = holdings.compute_monthly_results(
        holdings.deduplicate_holdings(deciles, group_cols),
        returns,
        group_cols,
        return_lag,
    )
    valid_returns = monthly_returns.where(isnotnull("ret"))
    return valid_returns.groupBy(*group_cols).agg(
        count("*").alias("n_months"), avg("ret").alias("mean_ret")
    )


def forecast_ic(
    ranked_df: DataFrame, returns: DataFrame, by: Sequence[str], return_lag: int = 1
) -> DataFrame:
    """Correlate forecast percentiles with forward returns per group and month (the information coefficient)."""
    joined_df = holdings.with_return_totals(
        ranked_df.where(isnotnull("percentile")), returns, return_lag
    )
    # Prefer same_ret: averaging identical returns can introduce rounding error that looks like real variation.
    pairs = joined_df.where("n_returns > 0").withColumn(
        "ret", coalesce("same_ret", try_divide("total", "n_returns"))
    )
    stddev_product = stddev_pop("percentile") * stddev_pop("ret")
    correlation = try_divide(covar_pop("percentile", "ret"), stddev_product)
    is_defined = (
        (count("*") >= 3)
        & _has_multiple_values("percentile")
        & _has_multiple_values("ret")
        & (stddev_product > 0)
    )
    return pairs.groupBy(*by, "month_end").agg(
        count("*").alias("n"),
        when(is_defined, greatest(lit(-1.0), least(lit(1.0), correlation))).alias(
            "forecast_ic"
        ),
    )
