"""Parse return matrices: a header of asset ids, then lines with a date and one return per asset.

Lines are split into arrays rather than DataFrame columns, so files can be arbitrarily wide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    isnotnull,
    last_day,
    posexplode,
    regexp_extract,
    trim,
)

from factorloom.functions.dates import DATE_FORMATS, parse_day
from factorloom.functions.values import finite_or_null, parse_decimal
from factorloom.sources.text_files import (
    QUOTED_FIELD_PATTERN,
    parse_field,
    parse_fields,
    split_line,
    join_headers,
)

HEADER_LINE = 1
# Tokens that represent a missing return.
MISSING_VALUES = ("", "NA", "NaN")


def get_body_lines(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Return the non-blank lines after the header, with the first field as ``date_text``."""
    body = lines.where((col("line_no") > HEADER_LINE) & (trim("line") != ""))
    first_field = regexp_extract(
        "line",
        rf"^(?:{QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)" if quoted else "^[^,]*+",
        0,
    )
    return body.withColumn("date_text", parse_field(first_field, quoted))


def parse_matrix_cells(
    lines: DataFrame, date_formats: Sequence[str] = DATE_FORMATS, quoted: bool = False
) -> DataFrame:
    """Unpivot to one row per line and named asset column, with the cell's ``text``, ``ret`` and ``valid`` flag."""
    header_names = parse_fields(col("line"), quoted)
    fields = split_line(col("line"), quoted)
    headers = lines.where(col("line_no") == HEADER_LINE).select(
        "file_id", header_names.alias("names")
    )
    month_end = last_day(parse_day(col("date_text"), date_formats))
    body = get_body_lines(lines, quoted).withColumns(
        {"fields": fields, "month_end": month_end}
    )
    exploded_cell = posexplode(arrays_zip("names", "fields")).alias("position", "cell")
    cells = join_headers(body, headers, "inner").select(
        "file_id", "line_no", "month_end", exploded_cell
    )
    cells = cells.withColumn("text", parse_field(col("cell.fields"), quoted))
    asset_cells = cells.where("position > 0 and cell.names != ''").selectExpr(
        "file_id",
        "line_no",
        "position + 1 as col_no",
        "cell.names as asset_id",
        "month_end",
        "coalesce(text, '') as text",
    )
    parsed = asset_cells.withColumn("ret", parse_decimal(col("text"))).withColumn(
        "ret", finite_or_null("ret")
    )
    return parsed.withColumn(
        "valid", col("text").isin(*MISSING_VALUES) | isnotnull("ret")
    )


def get_valid_returns(cells: DataFrame) -> DataFrame:
    """Return the valid cells. Missing returns and invalid dates are kept as nulls."""
    return cells.where("valid").drop("text", "valid")


def get_invalid_cells(cells: DataFrame) -> DataFrame:
    return cells.where("not valid").select(
        "file_id", "line_no", "col_no", "asset_id", "text"
    )
