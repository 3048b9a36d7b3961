"""Readers and declared schemas for the input tables in a data directory.

Each table is stored as ``<name>.parquet``, either a file or a directory. The three vendor inputs may
instead be a directory ``<name>`` of raw text files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.holdings import clean_asset_returns
from factorloom.sources.benchmark_files import BENCHMARKS, parse_benchmark_lines
from factorloom.sources.factor_files import STANDARD_LAYOUT
from factorloom.sources.tables import resolve_hadoop_path, path_exists
from factorloom.sources.text_files import read_lines

PANEL_VALUE_COLUMNS = tuple(STANDARD_LAYOUT.numbers)
LINES_SCHEMA = "file_id long, line_no long, line string"
FEED_KEYS_SCHEMA = "row_id long, loaded_on date, security_id string, obs_date date"


def _double_columns_ddl(names) -> str:
    return ", ".join(f"{name} double" for name in names)


SCHEMAS = {
    "factor_lines": LINES_SCHEMA,
    "return_lines": LINES_SCHEMA,
    "bench_rows": f"file_id long, line_no long, date_text string, {_double_columns_ddl(BENCHMARKS)}",
    "factor_panel": f"{FEED_KEYS_SCHEMA}, {_double_columns_ddl(PANEL_VALUE_COLUMNS)}",
    "asset_returns": "asset_id string, ret_date date, ret double, loaded_on date",
    "series_returns": "row_id long, series_id long, ret_date date, ret double",
    "model_scores": "strategy_id long, score_date date, security_id string, score double, outcome double",
    "pick_lists": "list_id long, portfolio_id long, pick_date date, asset_ids array<string>",
    "portfolios": "portfolio_id long, portfolio_name string, series_id long",
    "linear_models": "model_name string, model_month date, feature string, coef double",
}
TEXT_INPUTS = ("factor_lines", "return_lines", "bench_rows")
# Tables with expensive per-row processing, mapped to the columns that identify a row.
REPARTITION_KEYS = {
    "factor_lines": ("file_id", "line_no"),
    "return_lines": ("file_id", "line_no"),
    "bench_rows": ("file_id", "line_no"),
    "factor_panel": ("row_id",),
    "pick_lists": ("list_id",),
}
# Size range in bytes where a table is worth repartitioning but may still be a single Parquet row group.
REPARTITION_SIZE_RANGE = range(2**20, 2**27)


def _repartition_if_needed(df: DataFrame, name: str, path: str) -> DataFrame:
    """Repartition a table that would otherwise be read and processed by only one or two tasks."""
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    if (
        name in REPARTITION_KEYS
        and fs.getContentSummary(hadoop_path).getLength() in REPARTITION_SIZE_RANGE
    ):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *REPARTITION_KEYS[name]
        )
    return df


def read_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    benchmarks: Sequence[str] = BENCHMARKS,
) -> DataFrame:
    """Read an input table. ``benchmarks`` lists the fields to extract from benchmark text files."""
    path = f"{data_dir}/{name}.parquet"
    if name in TEXT_INPUTS and not path_exists(spark, path):
        lines = read_lines(spark, f"{data_dir}/{name}")
        return (
            parse_benchmark_lines(lines, benchmarks) if name == "bench_rows" else lines
        )
    return _repartition_if_needed(
        spark.read.schema(SCHEMAS[name]).parquet(path), name, path
    )


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``asset_returns``, keyed by asset and month to match holdings."""
    return clean_asset_returns(read_input(spark, data_dir, "asset_returns"))


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet input as a stream that processes each file once, as it arrives."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return _repartition_if_needed(
        reader.parquet(f"{data_dir}/{{{name}.parquet}}"),
        name,
        f"{data_dir}/{name}.parquet",
    )
