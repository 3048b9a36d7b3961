"""Read directories of text files as numbered lines, the input format for all vendor file parsers."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

from factorloom.operators.skew import (
    SUM,
    OrderedGroups,
    broadcast_if_small,
    join_skew_aware,
)
from factorloom.session import materialize

INVALID_IDENTIFIER_PATTERN = r"\W+|^(?=\d)"
# A field fully enclosed in double quotes, with inner quotes doubled and optional surrounding spaces.
QUOTED_FIELD_PATTERN = ' *+"[^"]*+(?:""[^"]*+)*+" *+'


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``file_id``, ``line_no`` and ``line`` for every line, even in files that span multiple splits.

    Files are numbered from 1 in path order, so the paths of later deliveries must sort after earlier ones.
    """
    # Positions increase within a split but are not stable across reads, so materialize them.
    lines = materialize(
        spark.read.text(input_dir).select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line"),
        )
    )
    splits = lines.groupBy("path", "split").agg(
        F.min("position").alias("first"), count("*").alias("n")
    )
    running_count = F.sum("n").over(Window.partitionBy("path").orderBy("split"))
    derived_cols = {
        "folder": lit(input_dir),
        "starts_file": (running_count == col("n")).cast("int"),
        "shift": running_count - col("n") - col("first") + 1,
    }
    ordered_splits = OrderedGroups.of(
        materialize(splits.withColumns(derived_cols)), ["folder"], ["path", "split"]
    )
    numbered_splits = ordered_splits.running(
        "file_id", SUM, col("starts_file")
    ).rows.drop("folder")
    joined = join_skew_aware(
        lines, broadcast_if_small(materialize(numbered_splits)), ["path", "split"]
    )
    return joined.selectExpr("file_id", "position + shift as line_no", "line")


def column_name(field: str) -> str:
    """Normalize a header field to a column name, e.g. ``Book/Price`` to ``book_price`` and ``12M`` to ``_12m``."""
    return re.sub(
        INVALID_IDENTIFIER_PATTERN, "_", field.strip(), flags=re.ASCII
    ).lower()


def split_line(line: Column, quoted: bool = False) -> Column:
    """Split a line on commas, ignoring those inside quoted fields if ``quoted``. Quotes are preserved.

    Backslashes, and quotes that do not enclose a whole field, are treated as literal characters. Unlike
    ``from_csv``, this needs no schema, so the number of fields is arbitrary and can vary between lines.
    """
    if not quoted:
        return split(line, ",")
    return regexp_extract_all(
        concat(line, lit(",")), lit(f"({QUOTED_FIELD_PATTERN}|[^,]*+),")
    )


def parse_field(raw_field: Column, quoted: bool = False) -> Column:
    """Trim surrounding spaces from a field and, if ``quoted``, unquote it."""
    text = trim(raw_field)
    if not quoted:
        return text
    unquoted = replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
    return when(text.rlike(rf"^{QUOTED_FIELD_PATTERN}\z"), trim(unquoted)).otherwise(
        text
    )


def parse_fields(line: Column, quoted: bool = False) -> Column:
    return transform(
        split_line(line, quoted), lambda raw_field: parse_field(raw_field, quoted)
    )


def join_headers(lines: DataFrame, headers: DataFrame, how: str = "left") -> DataFrame:
    """Join each line to its file's header metadata. Lines are shuffled only if headers are too large to broadcast."""
    return join_skew_aware(lines, broadcast_if_small(headers), ["file_id"], how)
