"""Jobs that compute weights, returns, turnover and benchmark comparisons from managers' pick lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators import holdings, performance, turnover
from factorloom.sources import matrices
from factorloom.sources.inputs import read_input, read_returns
from factorloom.sources.tables import OutputFolder

PORTFOLIO_KEY = ("portfolio_id",)
HOLDING_KEY = ("portfolio_id", "month_end", "asset_id")


def _read_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings.explode_pick_lists(read_input(spark, data_dir, "pick_lists"))


def _read_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings.deduplicate_holdings(_read_picks(spark, data_dir), PORTFOLIO_KEY)


def _compute_monthly_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings.compute_monthly_results(
        _read_holdings(spark, data_dir), read_returns(spark, data_dir), PORTFOLIO_KEY
    )


def _compute_rebalance_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnover.compute_rebalance_moves(_read_picks(spark, data_dir), PORTFOLIO_KEY)


def equal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten pick lists into distinct monthly holdings with equal weights."""
    return holdings.with_equal_weights(_read_holdings(spark, data_dir), PORTFOLIO_KEY)


def export_weight_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each portfolio's month-by-asset weights to ``weight_matrices`` and return the populated cells."""
    cells_df = matrices.build_weight_cells(equal_weights(spark, data_dir))
    written_df = matrices.write_matrices(
        cells_df, PORTFOLIO_KEY, OutputFolder.at(spark, out_dir), "weight_matrices"
    )
    return written_df.select(
        "portfolio_id", "month_label", "asset_id", "col_no", "weight"
    )


def holding_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each weighted holding to all of its realised returns for the same month."""
    joined_df = holdings.attach_returns(
        equal_weights(spark, data_dir), read_returns(spark, data_dir)
    )
    return joined_df.select(*HOLDING_KEY, "weight", "ret")


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's equal-weighted monthly return and cumulative growth."""
    return holdings.backtest(
        _read_holdings(spark, data_dir), read_returns(spark, data_dir), PORTFOLIO_KEY
    )


def evaluate_portfolios(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each portfolio's final growth and information coefficient.

    Writes ``portfolio_returns`` and ``portfolio_summary``.
    """
    out = OutputFolder.at(spark, out_dir)
    monthly_df = out.write("portfolio_returns", portfolio_returns(spark, data_dir))
    return out.write(
        "portfolio_summary",
        performance.summarize_performance(monthly_df, PORTFOLIO_KEY),
    )


def period_total_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each portfolio's monthly sums of holding returns."""
    return performance.describe_months(
        _compute_monthly_results(spark, data_dir).where("matched"),
        PORTFOLIO_KEY,
        "total",
    )


def portfolio_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each portfolio's monthly return and cumulative growth against its benchmark."""
    monthly_df = _compute_monthly_results(spark, data_dir).join(
        read_input(spark, data_dir, "portfolios"), "portfolio_id"
    )
    benchmarks_df = performance.clean_series_returns(
        read_input(spark, data_dir, "series_returns")
    )
    return performance.compare_to_benchmark(
        monthly_df, benchmarks_df, PORTFOLIO_KEY
    ).select(
        "portfolio_id",
        "month_end",
        "series_id",
        "ret",
        "bench_ret",
        "active_ret",
        "growth",
        "bench_growth",
    )


def holding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets that enter or exit each portfolio at every rebalance."""
    return turnover.filter_holding_changes(_compute_rebalance_moves(spark, data_dir))


def turnover_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries, exits, retained holdings and allowed swaps (capped at four) per rebalance."""
    return turnover.count_turnover(
        _compute_rebalance_moves(spark, data_dir), PORTFOLIO_KEY
    )


def sample_holding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of the entries and exits to swap at each rebalance."""
    swaps_df = turnover.sample_swaps(
        _compute_rebalance_moves(spark, data_dir), PORTFOLIO_KEY
    )
    return swaps_df.select("portfolio_id", "month_end", "move", "draw_no", "asset_id")


def capped_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's holdings with every rebalance capped at four swaps from the previous selection."""
    return turnover.apply_turnover_cap(
        _compute_rebalance_moves(spark, data_dir), PORTFOLIO_KEY
    ).select(*HOLDING_KEY, "move", "held")


def capped_rebalance_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the cost of the four-swap turnover cap by comparing capped and uncapped monthly returns."""
    return turnover.compute_turnover_cap_cost(
        capped_rebalance(spark, data_dir), read_returns(spark, data_dir), PORTFOLIO_KEY
    )
