"""Growth, drawdowns and summary statistics of return series.

A series is a group of rows with a ``ret`` column that holds fractions: 0.01 is 1%.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    isnotnull,
    lag,
    last_day,
    lit,
    max_by,
    nanvl,
    percentile,
    product,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from factorloom.functions.distributions import t_p_value
from factorloom.functions.values import finite_or_null
from factorloom.operators.ranking import with_percentile_in_small_groups
from factorloom.operators.skew import MAX, PRODUCT, OrderedGroups, join_skew_aware

# Round computed returns to this many decimals before ranking, so that summation order cannot break a tie.
RANKING_DECIMALS = 10
# Skip the significance test when a fit leaves at most this fraction of the squared returns unexplained.
EXACT_FIT_TOLERANCE = 1e-12


def clean_series_returns(series_returns: DataFrame) -> DataFrame:
    """Drop rows without a date and set non-finite returns to null."""
    return series_returns.where(isnotnull("ret_date")).withColumn(
        "ret", finite_or_null("ret")
    )


def with_growth(
    series: OrderedGroups, return_col: str = "ret", output_col: str = "growth"
) -> OrderedGroups:
    """Add cumulative growth: the running product of (1 + return).

    Returns that are null or below -1 are skipped and get null growth. After a total loss, growth stays at zero.
    """
    factor = when(col(return_col) >= -1, 1 + col(return_col))
    # NaN only arises when a total loss (zero) is multiplied by a product that overflowed.
    growth = when(factor.isNotNull(), nanvl(col(output_col), lit(0.0)))
    return series.running(output_col, PRODUCT, factor).with_column(output_col, growth)


def with_monthly_growth(
    monthly_df: DataFrame,
    group_cols: Sequence[str],
    return_col: str = "ret",
    output_col: str = "growth",
) -> DataFrame:
    """Apply ``with_growth`` to series with one row per ``month_end``."""
    return with_growth(
        OrderedGroups.monthly(monthly_df, group_cols), return_col, output_col
    ).rows


def with_drawdown(series: OrderedGroups) -> OrderedGroups:
    """Add ``peak_ret``, the running maximum period return, and ``drawdown``, the shortfall from it."""
    series = series.running("peak_ret", MAX, col("ret"))
    series = series.with_column("peak_ret", when(isnotnull("ret"), col("peak_ret")))
    return series.with_column("drawdown", col("peak_ret") - col("ret"))


def with_wealth_drawdown(series: OrderedGroups) -> OrderedGroups:
    """Add ``wealth_drawdown``: the fractional decline from peak compounded wealth, including the initial 1."""
    series = with_growth(series).running("peak_growth", MAX, col("growth"))
    ratio_to_peak = col("growth") / greatest("peak_growth", lit(1.0))
    return series.with_column("wealth_drawdown", nanvl(1 - ratio_to_peak, lit(0.0)))


def compute_information_coefficient(
    ranked_df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n``, ``ic``, ``t_stat``, ``p_value`` and any ``extra_aggs`` for each series.

    ``ic`` is the slope of a no-intercept regression of the return, in percent, on its own ``percentile``
    within the series. It measures return dispersion; for forecast skill see ``forecasts.forecast_ic``.
    """
    x = col("percentile").cast("double")
    y = 100 * col("ret")
    moments = ranked_df.groupBy(*group_cols).agg(
        count("ret").alias("n"),
        avg(x).alias("_x"),
        avg(y).alias("_y"),
        var_pop(x).alias("_xx"),
        var_pop(y).alias("_yy"),
        covar_pop(x, y).alias("_xy"),
        *extra_aggs,
    )
    # Central moments keep the MSE of a long constant series at zero; raw sums would accumulate rounding error.
    mse = expr("_yy - 2 * ic * _xy + ic * ic * _xx + pow(_y - ic * _x, 2)")
    standard_error = sqrt(try_divide(mse, expr("(n - 1) * (_xx + _x * _x)")))
    is_testable = mse > EXACT_FIT_TOLERANCE * expr("_yy + _y * _y")
    return (
        moments.withColumn("ic", expr("(_xy + _x * _y) / (_xx + _x * _x)"))
        .withColumn("t_stat", when(is_testable, try_divide("ic", standard_error)))
        .withColumn("p_value", t_p_value(col("t_stat"), col("n") - 1))
        .drop("_x", "_y", "_xx", "_yy", "_xy")
    )


def summarize_performance(
    monthly_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute final growth and the information coefficient for monthly series with ``ret`` and ``growth``."""
    ranked_df = with_percentile_in_small_groups(
        monthly_df, group_cols, F.round("ret", RANKING_DECIMALS)
    )
    final_growth = max_by("growth", when(isnotnull("growth"), col("month_end")))
    summary = compute_information_coefficient(
        ranked_df, group_cols, final_growth.alias("final_growth")
    )
    return summary.select(
        *group_cols,
        col("n").alias("n_months"),
        "final_growth",
        "ic",
        "t_stat",
        "p_value",
    )


def compute_mean_value_growth(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the monthly ``mean_<value_col>``, its ``pct_change`` from the previous row, and cumulative growth."""
    mean_col = f"mean_{value_col}"
    means = (
        df.where(isnotnull(value_col))
        .groupBy(*group_cols, "month_end")
        .agg(avg(value_col).alias(mean_col))
    )
    previous_mean = lag(mean_col).over(
        Window.partitionBy(*group_cols).orderBy("month_end")
    )
    changes = means.withColumn("pct_change", try_divide(mean_col, previous_mean) - 1)
    return with_monthly_growth(changes, group_cols, "pct_change")


def describe_months(
    monthly_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of a monthly value."""
    quartiles = percentile(value_col, [0.25, 0.5, 0.75])
    return monthly_df.groupBy(*group_cols).agg(
        count(value_col).alias("n_months"),
        avg(value_col).alias(f"mean_{value_col}"),
        stddev_samp(value_col).alias(f"std_{value_col}"),
        F.min(value_col).alias(f"min_{value_col}"),
        *[quartiles[i].alias(name) for i, name in enumerate(["q25", "q50", "q75"])],
        F.max(value_col).alias(f"max_{value_col}"),
    )


def compound_by_month(returns: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compound returns of any frequency into one ``ret`` per series and calendar month."""
    valid_df = returns.where(col("ret") >= -1)
    monthly_groups = valid_df.groupBy(
        *group_cols, last_day("ret_date").alias("month_end")
    )
    return monthly_groups.agg((product(1 + col("ret")) - 1).alias("ret"))


def compare_to_benchmark(
    monthly_df: DataFrame, benchmarks: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join monthly returns to those of the benchmark identified by ``series_id``.

    Both are compounded over their common months only, so that the growth curves are comparable.
    """
    benchmark_returns = compound_by_month(benchmarks, ["series_id"]).withColumnRenamed(
        "ret", "bench_ret"
    )
    joined_df = join_skew_aware(
        monthly_df.where(col("ret") >= -1),
        benchmark_returns,
        ["series_id", "month_end"],
    )
    joined_df = joined_df.withColumn("active_ret", col("ret") - col("bench_ret"))
    return with_monthly_growth(
        with_monthly_growth(joined_df, group_cols),
        group_cols,
        "bench_ret",
        "bench_growth",
    )
