"""Factor export files: a preamble, a header, then one stock and month per line.

The vendor does not quote company names, so a line can have more commas than fields. The name is
always the second field, and every surplus piece belongs to it. The order of the other fields varies
from file to file. A layout may say that files are ``quoted``, as a spreadsheet would write them. Any field
may then stand in double quotes, and unquoted commas in a name are still repaired.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    last_day,
    length,
    lit,
    replace,
    size,
    sort_array,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from factorloom.functions.dates import DATE_FORMATS, date_format_to_regex, parse_day
from factorloom.functions.values import (
    extract_asset_id,
    quote_csv_field,
    finite_or_null,
    parse_decimal,
)
from factorloom.operators.panel import PANEL_KEY
from factorloom.operators.skew import latest_per_key
from factorloom.session import materialize
from factorloom.sources.tables import Table
from factorloom.sources.text_files import (
    column_name,
    parse_field,
    parse_fields,
    split_line,
    join_headers,
)

# Export format: the header line number, the required fields and the default factors.
HEADER_LINE = 5
FIXED_FIELDS = ("Symbol", "Company Name", "DATE", "SEDOL", "FS_ID", "RETURN", "CTEF")
STANDARD_FACTORS = tuple(f"F{number:02}" for number in range(1, 23))

# Deduplication order: keep the most recently delivered line for each security and month.
DELIVERY_ORDER = ("file_id", "line_no")
REJECTION_REASONS = ("short", "no_id", "bad_date")


@dataclass(frozen=True)
class FactorLayout:
    """File format options: the factor fields (in addition to the fixed fields), date formats and quoting."""

    factors: tuple[str, ...]
    date_formats: tuple[str, ...] = DATE_FORMATS
    quoted: bool = False

    def __post_init__(self):
        if len(self.numbers) != len(self.factors) + 2:
            raise ValueError(
                f"Factor names must give distinct column names: {self.factors}"
            )
        if not [date_format_to_regex(date_format) for date_format in self.date_formats]:
            raise ValueError("At least one date format is needed")

    @property
    def fields(self) -> tuple[str, ...]:
        return (*FIXED_FIELDS, *self.factors)

    @property
    def numbers(self) -> dict[str, str]:
        """Mapping from each numeric panel column to its source header name.

        Non-standard factors are prefixed so that a name such as ``Label`` cannot collide with the label column.
        """
        columns = [
            column_name(name if name in STANDARD_FACTORS else f"f_{name}")
            for name in self.factors
        ]
        return {"ret_score": "RETURN", "ctef": "CTEF"} | dict(
            zip(columns, self.factors)
        )

    @property
    def panel_schema(self) -> StructType:
        keys_ddl = "security_id string, month_end date, asset_id string, file_id long, line_no long"
        return StructType.fromDDL(
            keys_ddl + "".join(f", `{name}` double" for name in self.numbers)
        )


STANDARD_LAYOUT = FactorLayout(STANDARD_FACTORS)


def _is_body_line() -> Column:
    return (col("line_no") > HEADER_LINE) & (length("line") > 1)


def get_body_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines after the header that are longer than one character."""
    return lines_df.where(_is_body_line())


def get_header_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(col("line_no") == HEADER_LINE)


def _with_fields(lines_df: DataFrame, layout: FactorLayout) -> DataFrame:
    """Add the token count ``n_pieces``, and ``fields`` with the company name rejoined (null if too few tokens)."""
    n_fields = len(layout.fields)
    n_extra = col("n_pieces") - n_fields
    company_name = array_join(F.slice("pieces", 2, n_extra + 1), ",")
    rejoined = concat(
        array(get("pieces", 0), company_name),
        F.slice("pieces", 2 - n_fields, n_fields - 2),
    )
    return (
        lines_df.withColumn("pieces", split_line(col("line"), layout.quoted))
        .withColumn("n_pieces", size("pieces"))
        .withColumn(
            "fields", when(n_extra == 0, col("pieces")).when(n_extra > 0, rejoined)
        )
        .drop("pieces")
    )


def parse_headers(
    lines_df: DataFrame, layout: FactorLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return one row per file header, with each field's index (-1 if missing) and whether it matches the layout."""

    def index_of(name: Column | str) -> Column:
        return array_position("names", name).cast("int") - 1

    has_expected_fields = sort_array("names") == sort_array(lit(list(layout.fields)))
    return (
        get_header_lines(lines_df)
        .withColumn("names", parse_fields(col("line"), layout.quoted))
        .select(
            "file_id",
            index_of("SEDOL").alias("id_at"),
            index_of("DATE").alias("date_at"),
            transform(lit(list(layout.numbers.values())), index_of).alias("numbers_at"),
            (has_expected_fields & (index_of("Company Name") == 1)).alias("header_ok"),
        )
    )


def _get_field(index: Column | str | int, layout: FactorLayout) -> Column:
    return parse_field(get("fields", index), layout.quoted)


def parse_lines(
    lines_df: DataFrame,
    headers_df: DataFrame,
    layout: FactorLayout = STANDARD_LAYOUT,
    with_names: bool = False,
) -> DataFrame:
    """Parse each line's key and ``numbers`` using its file's header. Excluded rows get the ``line`` and a ``reason``.

    ``has_header`` is false if the file's header is missing from ``headers_df``. ``with_names`` adds
    ``company_name``, which the models do not use.
    """
    key_cols = {
        "security_id": _get_field("id_at", layout),
        "day": _get_field("date_at", layout),
    }
    reason = (
        when(~_is_body_line(), "skipped")
        .when(isnull("fields"), "short")
        .when(isnull("security_id") | (col("security_id") == ""), "no_id")
        .when(isnull("month_end"), "bad_date")
    )
    validated_df = (
        _with_fields(join_headers(lines_df, headers_df), layout)
        .withColumns(key_cols)
        .withColumn("month_end", last_day(parse_day(col("day"), layout.date_formats)))
        .withColumn("reason", reason)
    )
    raw_values = transform(
        "numbers_at",
        lambda idx: _get_field(idx, layout) if layout.quoted else get("fields", idx),
    )
    return validated_df.select(
        *PANEL_KEY,
        *DELIVERY_ORDER,
        isnotnull("header_ok").alias("has_header"),
        "reason",
        when(isnotnull("reason"), col("line")).alias("line"),
        transform(raw_values, parse_decimal).alias("numbers"),
        *([_get_field(1, layout).alias("company_name")] if with_names else []),
    )


def extract_date_strings(
    lines_df: DataFrame, layout: FactorLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return ``file_id`` and ``date_text`` for each body line that has enough fields."""
    fields_df = _with_fields(
        join_headers(get_body_lines(lines_df), parse_headers(lines_df, layout)), layout
    )
    complete_df = fields_df.where(col("n_pieces") >= len(layout.fields))
    return complete_df.select(
        "file_id", _get_field("date_at", layout).alias("date_text")
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(col("reason").isin(*REJECTION_REASONS)).select(
        *DELIVERY_ORDER, "reason", "line"
    )


def build_typed_panel(
    parsed_df: DataFrame, layout: FactorLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the entire latest valid line per security and month as a typed row. Unparseable numbers are null."""
    passthrough_cols = [
        name for name in ("company_name", *DELIVERY_ORDER) if name in parsed_df.columns
    ]
    valid_df = parsed_df.where(isnull("reason")).select(
        *PANEL_KEY, *passthrough_cols, "numbers"
    )
    numeric_exprs = [
        f"numbers[{index}] as `{name}`" for index, name in enumerate(layout.numbers)
    ]
    return (
        latest_per_key(valid_df, PANEL_KEY, DELIVERY_ORDER)
        .withColumn("asset_id", extract_asset_id("security_id"))
        .selectExpr(*PANEL_KEY, "asset_id", *passthrough_cols, *numeric_exprs)
        .withColumns({name: finite_or_null(name) for name in layout.numbers})
    )


def audit(parsed_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Report header validity and line counts by outcome for each file, given the output of ``parse_lines``."""
    outcomes_df = materialize(parsed_df.select("file_id", "reason", *PANEL_KEY))
    reason_conditions = {
        f"n_{reason}": col("reason") == reason
        for reason in ("skipped", *REJECTION_REASONS)
    }
    counts_df = outcomes_df.groupBy("file_id").agg(
        count("*").alias("n_lines"),
        *[
            count_if(condition).alias(name)
            for name, condition in reason_conditions.items()
        ],
        count_if(isnull("reason")).alias("n_accepted"),
    )
    latest_df = (
        outcomes_df.where(isnull("reason"))
        .groupBy(*PANEL_KEY)
        .agg(F.max("file_id").alias("file_id"))
    )
    loaded_counts_df = latest_df.groupBy("file_id").agg(count("*").alias("n_loaded"))
    file_stats_df = counts_df.join(loaded_counts_df, "file_id", "left").join(
        headers_df, "file_id", "left"
    )
    return file_stats_df.selectExpr(
        "file_id",
        "coalesce(header_ok, false) as header_ok",
        "n_lines",
        *reason_conditions,
        "n_accepted - zeroifnull(n_loaded) as n_superseded",
        "zeroifnull(n_loaded) as n_loaded",
    )


def repair_lines(
    lines_df: DataFrame, layout: FactorLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Add ``n_pieces``, ``company_name`` and ``repaired`` (the line with the company name quoted) to body lines.

    ``company_name`` and ``repaired`` are null if the line has too few fields.
    """
    raw_name = get("fields", 1)
    is_quoted = (
        (length(raw_name) >= 2) & raw_name.startswith('"') & raw_name.endswith('"')
    )
    unquoted_name = replace(
        substring(raw_name, 2, length(raw_name) - 2), lit('""'), lit('"')
    )
    leading_fields = array(get("fields", 0), quote_csv_field(col("company_name")))
    repaired_line = array_join(
        concat(leading_fields, F.slice("fields", 3, len(layout.fields) - 2)), ","
    )
    return (
        _with_fields(get_body_lines(lines_df), layout)
        .withColumn("company_name", when(is_quoted, unquoted_name).otherwise(raw_name))
        .withColumn("repaired", repaired_line)
        .drop("fields")
    )


def write_repaired(lines_df: DataFrame, repaired_df: DataFrame, table: Table) -> str:
    """Write each file's header and repaired lines to partition ``file_id=<id>``, and return the parent directory.

    A large file is split into several part files; read them in filename order to preserve line order.
    """
    headers_df = get_header_lines(lines_df).select(*DELIVERY_ORDER, "line")
    body_df = repaired_df.selectExpr(*DELIVERY_ORDER, "repaired as line").where(
        isnotnull("line")
    )
    sorted_df = headers_df.unionByName(body_df).orderBy(*DELIVERY_ORDER).drop("line_no")
    return table.publish(sorted_df.write.partitionBy("file_id").text)
