"""Parsing for benchmark files, where each line holds a date and the period returns of several benchmarks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_overlap,
    bool_or,
    btrim,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    transform,
)

from factorloom.functions.dates import parse_compact_day
from factorloom.functions.values import finite_or_null, parse_decimal
from factorloom.sources.text_files import (
    INVALID_IDENTIFIER_PATTERN,
    column_name,
    split_line,
    join_headers,
)

BENCHMARKS = ("emerging", "overseas", "large_cap")
DATE_FIELDS = ("date_text", "date")


def parse_benchmark_lines(
    lines_df: DataFrame, benchmarks: Sequence[str] = BENCHMARKS
) -> DataFrame:
    """Parse lines from CSV files with headers into rows with ``date_text`` and one column per benchmark.

    Fields are located by each file's header, after normalizing case and punctuation. Duplicate names resolve
    to the first match, and missing columns are null. Raises ``ValueError`` if no file has any of the benchmarks.
    Any field may be double-quoted; commas inside quotes are not treated as delimiters.
    """
    columns = [column_name(name) for name in benchmarks]
    fields = transform(
        split_line(col("line"), quoted=True), lambda field: btrim(field, lit(' "'))
    )
    header_names = transform(
        fields,
        lambda name: lower(regexp_replace(name, INVALID_IDENTIFIER_PATTERN, "_")),
    )
    headers_df = lines_df.where("line_no = 1").select(
        "file_id", header_names.alias("names")
    )
    has_match, example = headers_df.agg(
        bool_or(arrays_overlap("names", lit(columns))), F.min("names")
    ).first()
    if example and not has_match:
        raise ValueError(
            f"No benchmark file has any of {columns}; name the benchmarks among {example}."
        )

    def get_field(name: str) -> Column:
        return get("fields", (array_position("names", name) - 1).cast("int"))

    body_df = lines_df.where("line_no > 1 and trim(line) != ''").withColumn(
        "fields", fields
    )
    date_col = coalesce(*map(get_field, DATE_FIELDS)).alias("date_text")
    return_cols = [parse_decimal(get_field(name)).alias(name) for name in columns]
    return join_headers(body_df, headers_df).select(
        "file_id", "line_no", date_col, *return_cols
    )


def find_invalid_date_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose ``date_text`` is not a valid ``yyyyMMdd`` date."""
    return df.where(parse_compact_day(col("date_text")).isNull())


def unpivot_benchmarks(df: DataFrame) -> DataFrame:
    """Unpivot each row with a valid date to one row per ``benchmark``, preserving dates and null returns."""
    benchmark_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    valid_df = df.withColumn("ret_date", parse_compact_day(col("date_text"))).where(
        isnotnull("ret_date")
    )
    long_df = valid_df.unpivot(
        ["file_id", "line_no", "ret_date"], benchmark_cols, "benchmark", "ret"
    )
    return long_df.select(
        "file_id",
        "line_no",
        "benchmark",
        "ret_date",
        finite_or_null("ret").alias("ret"),
    )
