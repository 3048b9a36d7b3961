"""Jobs that analyse the return series of indexes, funds and benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from factorloom.operators import performance, ranking
from factorloom.operators.skew import OrderedGroups
from factorloom.plans.ingest import ingest_benchmarks
from factorloom.plans.settings import STANDARD_FILES, FileSettings
from factorloom.session import materialize
from factorloom.sources.inputs import read_input
from factorloom.sources.tables import OutputFolder

SERIES_KEY = ("series_id",)
BENCHMARK_KEY = ("file_id", "benchmark")


def _read_series_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.clean_series_returns(
        read_input(spark, data_dir, "series_returns")
    )


def _read_ordered_series(spark: SparkSession, data_dir: str) -> OrderedGroups:
    return OrderedGroups.of(
        _read_series_returns(spark, data_dir), SERIES_KEY, ["ret_date", "row_id"]
    )


def series_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' cumulative growth from a base of 1. Growth stays at zero after a total loss."""
    series = performance.with_growth(_read_ordered_series(spark, data_dir))
    return series.rows.select("row_id", "series_id", "ret_date", "ret", "growth")


def series_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each period's running peak return and drawdown (the peak minus the period's return)."""
    series = performance.with_drawdown(_read_ordered_series(spark, data_dir))
    return series.rows.select("row_id", "series_id", "ret_date", "peak_ret", "drawdown")


def max_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' maximum drawdown, on both period returns and compounded wealth."""
    series = performance.with_wealth_drawdown(
        performance.with_drawdown(_read_ordered_series(spark, data_dir))
    )
    return series.rows.groupBy(*SERIES_KEY).agg(
        count("ret").alias("n"),
        F.max("drawdown").alias("max_drawdown"),
        F.max("wealth_drawdown").alias("max_wealth_drawdown"),
    )


def series_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank returns into percentile buckets 1 to 100 over the full history of each series."""
    ranked_df = ranking.with_percentile(
        _read_series_returns(spark, data_dir), SERIES_KEY, "ret"
    )
    return ranked_df.select("row_id", "series_id", "ret", "percentile")


def series_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' information coefficient: the regression slope of returns on their own percentiles."""
    return performance.compute_information_coefficient(
        series_percentiles(spark, data_dir), SERIES_KEY
    )


def report_benchmarks(rows: DataFrame, out: OutputFolder) -> DataFrame:
    """Write ``benchmark_report`` and ``rejected_benchmark_rows`` from raw benchmark rows."""

    def build_report() -> DataFrame:
        ranked_df = ranking.with_percentile(
            materialize(ingest_benchmarks(rows, out)), BENCHMARK_KEY, "ret"
        )
        series = performance.with_drawdown(
            OrderedGroups.of(ranked_df, BENCHMARK_KEY, ["ret_date", "line_no"])
        )
        max_drawdown = F.max("drawdown").alias("max_drawdown")
        summary_df = performance.compute_information_coefficient(
            series.rows, BENCHMARK_KEY, max_drawdown
        )
        return summary_df.select(
            *BENCHMARK_KEY, "n", "max_drawdown", "ic", "t_stat", "p_value"
        )

    return out.write("benchmark_report", build_report)


def benchmark_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: FileSettings = STANDARD_FILES,
) -> DataFrame:
    """Compute each benchmark's maximum drawdown and information coefficient from the raw benchmark files.

    Writes ``benchmark_report`` and ``rejected_benchmark_rows``.
    """
    raw_df = read_input(spark, data_dir, "bench_rows", settings.benchmarks)
    return report_benchmarks(raw_df, OutputFolder.at(spark, out_dir))
