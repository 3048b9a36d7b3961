"""Ingestion jobs for vendor files: factor exports, return matrices and benchmark files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    last_day,
    lit,
    when,
)

from factorloom.functions.dates import DATE_FORMATS, detect_date_format, parse_day
from factorloom.operators import panel
from factorloom.operators.skew import join_skew_aware
from factorloom.plans.settings import STANDARD_FILES, FileSettings
from factorloom.session import run_concurrently, materialize
from factorloom.sources import benchmark_files, factor_files, return_files
from factorloom.sources.factor_files import FactorLayout
from factorloom.sources.inputs import read_input
from factorloom.sources.tables import OutputFolder

COMMON_DATE_SETTINGS = FileSettings(
    date_formats=(*DATE_FORMATS, "yyyyMMdd", "yyyy/M/d", "d/M/yyyy")
)


def ingest_factors(
    lines: DataFrame, out: OutputFolder, layout: FactorLayout, with_names: bool = False
) -> DataFrame:
    """Parse factor file lines once, quarantine the rejected ones, and return all lines, including rejects."""
    parsed = materialize(
        factor_files.parse_lines(
            lines, factor_files.parse_headers(lines, layout), layout, with_names
        )
    )
    out.write("rejected_factor_lines", factor_files.get_rejected_lines(parsed))
    return parsed


def ingest_returns(
    lines: DataFrame, out: OutputFolder, settings: FileSettings
) -> DataFrame:
    """Parse return matrices once, quarantine invalid cells, and return the valid ones in long format."""
    cells = materialize(
        return_files.parse_matrix_cells(lines, settings.date_formats, settings.quoted)
    )
    out.write("rejected_return_cells", return_files.get_invalid_cells(cells))
    return return_files.get_valid_returns(cells)


def ingest_benchmarks(rows: DataFrame, out: OutputFolder) -> DataFrame:
    """Quarantine benchmark rows without a valid date, and unpivot the rest to long format."""
    out.write("rejected_benchmark_rows", benchmark_files.find_invalid_date_rows(rows))
    return benchmark_files.unpivot_benchmarks(rows)


def load_factor_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: FileSettings = STANDARD_FILES,
) -> DataFrame:
    """Load factor exports as typed rows, deduplicated to the latest version per security and month.

    Writes ``factors`` (with all-null columns dropped) and ``rejected_factor_lines``.
    """
    out = OutputFolder.at(spark, out_dir)
    parsed = ingest_factors(
        read_input(spark, data_dir, "factor_lines"), out, settings.layout
    )
    rows = materialize(factor_files.build_typed_panel(parsed, settings.layout))
    out.write("factors", panel.drop_empty_columns(rows))
    return rows


def load_return_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: FileSettings = STANDARD_FILES,
) -> DataFrame:
    """Unpivot date-by-asset return files into one row per cell.

    Writes ``returns`` and ``rejected_return_cells``.
    """
    out = OutputFolder.at(spark, out_dir)
    lines = read_input(spark, data_dir, "return_lines")
    return out.write("returns", ingest_returns(lines, out, settings))


def stock_months(
    factor_lines: DataFrame,
    return_lines: DataFrame,
    out: OutputFolder,
    settings: FileSettings = STANDARD_FILES,
) -> DataFrame:
    """Build and write ``stock_months`` from DataFrames of raw lines. See ``load_stock_months``."""
    steps = [
        lambda: ingest_factors(factor_lines, out, settings.layout, with_names=True),
        lambda: ingest_returns(return_lines, out, settings),
    ]
    parsed, returns = run_concurrently(out.spark, steps)
    join_keys = ["asset_id", "month_end"]
    monthly_returns = (
        returns.dropna()
        .groupBy(*join_keys)
        .agg(count("*").alias("n_returns"), avg("ret").alias("ret"))
    )
    rows = factor_files.build_typed_panel(parsed, settings.layout)
    joined = join_skew_aware(rows, monthly_returns, join_keys, "left").fillna(
        {"n_returns": 0}
    )
    return out.write("stock_months", joined.select(*rows.columns, "n_returns", "ret"))


def load_stock_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: FileSettings = STANDARD_FILES,
) -> DataFrame:
    """Load factor and return files as one row per security and month, with its company name and realised return.

    ``ret`` is the mean of the ``n_returns`` returns reported for the asset and month, or null if there are none.
    Writes ``stock_months``, ``rejected_factor_lines`` and ``rejected_return_cells``.
    """
    lines = [
        read_input(spark, data_dir, name) for name in ("factor_lines", "return_lines")
    ]
    return stock_months(*lines, OutputFolder.at(spark, out_dir), settings)


def load_benchmarks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: FileSettings = STANDARD_FILES,
) -> DataFrame:
    """Unpivot benchmark files into one row per line and benchmark.

    Writes ``benchmarks`` and ``rejected_benchmark_rows``.
    """
    out = OutputFolder.at(spark, out_dir)
    rows = read_input(spark, data_dir, "bench_rows", settings.benchmarks)
    return out.write("benchmarks", ingest_benchmarks(rows, out))


def repair_factor_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: FileSettings = STANDARD_FILES,
) -> DataFrame:
    """Rewrite factor exports as standard CSV, and return the repair result for each data line.

    Writes ``repaired_files`` and, for lines with too few fields, ``rejected_factor_lines``.
    """
    out = OutputFolder.at(spark, out_dir)
    lines = read_input(spark, data_dir, "factor_lines")
    repaired = materialize(factor_files.repair_lines(lines, settings.layout))
    flagged = repaired.withColumn("reason", when(isnull("repaired"), "short"))
    out.write("rejected_factor_lines", factor_files.get_rejected_lines(flagged))
    factor_files.write_repaired(lines, repaired, out.table("repaired_files"))
    return repaired.drop("line")


def audit_factor_files(
    spark: SparkSession, data_dir: str, settings: FileSettings = STANDARD_FILES
) -> DataFrame:
    """Count each factor file's lines by load status, to catch a bad delivery before it is used."""
    lines = read_input(spark, data_dir, "factor_lines")
    headers = factor_files.parse_headers(lines, settings.layout)
    return factor_files.audit(
        factor_files.parse_lines(lines, headers, settings.layout), headers
    )


def date_format_report(
    spark: SparkSession, data_dir: str, settings: FileSettings = COMMON_DATE_SETTINGS
) -> DataFrame:
    """Report the date formats and month coverage of each factor, return and benchmark file.

    Each date string is assigned to the first format that parses it as a valid date, otherwise to ``none``.
    Run this on a new delivery to decide which formats to configure for the loaders.
    """
    sources = {
        "factor": factor_files.extract_date_strings(
            read_input(spark, data_dir, "factor_lines"), settings.layout
        ),
        "return": return_files.get_body_lines(
            read_input(spark, data_dir, "return_lines"), settings.quoted
        ),
        "bench": read_input(spark, data_dir, "bench_rows", settings.benchmarks),
    }
    text = col("text")
    formats = settings.date_formats
    date_dfs = [
        rows.selectExpr(f"'{name}' source", "file_id", "trim(date_text) text")
        for name, rows in sources.items()
    ]
    # Aggregate first so that each distinct date string is parsed only once per file.
    counts = (
        reduce(DataFrame.unionByName, date_dfs)
        .groupBy("source", "file_id", "text")
        .count()
    )
    parsed_columns = {
        "date_format": coalesce(detect_date_format(text, formats), lit("none")),
        "day": parse_day(text, formats),
    }
    return (
        counts.withColumns(parsed_columns)
        .groupBy("source", "file_id", "date_format")
        .agg(
            F.sum("count").alias("n_lines"),
            count_distinct(last_day("day")).alias("n_months"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
