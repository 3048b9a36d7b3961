"""Export month-by-asset CSV matrices, one per group (portfolio or strategy).

Each group has its own columns, so ``pivot`` would need one job per group and all asset ids in one
process. Instead, each populated cell is assigned a column number, and each line is built by
concatenating its cells in order, padded with commas for the empty columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    when,
)

from factorloom.functions.dates import month_label
from factorloom.functions.values import quote_csv_field
from factorloom.operators.skew import SUM, OrderedGroups, join_skew_aware
from factorloom.session import block_rows, materialize, get_shuffle_partitions
from factorloom.sources.exports import export
from factorloom.sources.tables import OutputFolder

DATE_HEADER = "DATE"
# Options that make Spark's CSV writer output preformatted lines verbatim.
RAW_CSV_OPTIONS = {
    "sep": "\x1f\x1e\x1d\x1c",
    "quote": "",
    "escapeQuotes": False,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def build_weight_cells(weighted_holdings: DataFrame) -> DataFrame:
    """Build weight matrix cells from holdings with a ``weight`` column."""
    return weighted_holdings.withColumns(
        {"month_label": month_label("month_end"), "cell_value": col("weight")}
    )


def build_carried_cells(
    carried_exits: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Build cells from ``carry_forward_exits`` output, averaging each asset's distinct values in its new month."""
    cell_key = [*by, "month_end", "new_month", "asset_id"]
    distinct_values = (
        carried_exits.where(isnotnull(value_col))
        .select(*cell_key, value_col)
        .distinct()
    )
    means = distinct_values.groupBy(*cell_key).agg(avg(value_col).alias("cell_value"))
    return means.withColumn("month_label", month_label("new_month")).drop("new_month")


def _assign_column_numbers(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign a ``col_no`` to each asset within its group. Column 1 is reserved for the date."""
    assets = materialize(cells.select(*by, "asset_id").distinct())
    numbered = OrderedGroups.of(assets, by, ["asset_id"]).running("number", SUM, lit(1))
    return numbered.rows.selectExpr(*by, "asset_id", "int(number + 1) as col_no")


def _build_csv_lines(
    numbered_cells: DataFrame, column_numbers: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Build one CSV ``line`` per group and ``month_label``. The header line has a null month."""
    asset_id = col("asset_id")
    header_text = when(asset_id.rlike('[,"\r\n]'), quote_csv_field(asset_id)).otherwise(
        asset_id
    )
    header_cells = column_numbers.select(*by, "col_no", header_text.alias("text"))
    value_cells = numbered_cells.selectExpr(
        *by, "month_label", "col_no", "string(cell_value) as text"
    )
    grouped = value_cells.unionByName(header_cells, allowMissingColumns=True).groupBy(
        *by, "month_label"
    )
    line_cells = grouped.agg(
        sort_array(collect_list(struct("col_no", "text"))).alias("cells")
    )
    widths = column_numbers.groupBy(*by).agg(F.max("col_no").alias("width"))

    commas = "repeat(',', cell.col_no - coalesce(get(cells, i - 1).col_no, 1))"
    line = concat(
        coalesce("month_label", lit(DATE_HEADER)),
        expr(f"array_join(transform(cells, (cell, i) -> {commas} || cell.text), '')"),
        expr("repeat(',', width - element_at(cells, -1).col_no)"),
    )
    return line_cells.join(widths, list(by), "left").select(
        *by, "month_label", "width", line.alias("line")
    )


def write_matrices(
    cells: DataFrame, by: Sequence[str], out: OutputFolder, name: str
) -> DataFrame:
    """Overwrite the export ``name`` with one CSV matrix per group and return the cells with their ``col_no``.

    ``cells`` has one ``cell_value`` per group, ``month_label`` and ``asset_id``. Months and assets are
    sorted ascending and missing cells are blank. Each matrix is a single file with a header, unless its asset
    count exceeds the rows per block: it may then be split at line boundaries into part files ordered by name.
    """
    cells = materialize(cells)
    column_numbers = materialize(_assign_column_numbers(cells, by))
    numbered_cells = join_skew_aware(cells, column_numbers, [*by, "asset_id"], "left")
    part_key = when(col("width") > block_rows(out.spark), col("month_label"))
    lines = _build_csv_lines(numbered_cells, column_numbers, by).withColumn(
        "part", part_key
    )
    lines = lines.repartitionByRange(get_shuffle_partitions(out.spark), *by, "part")
    # Split on newlines embedded in asset ids, which the writer would otherwise quote.
    rows = lines.select(
        *by, "month_label", posexplode(split("line", "\n")).alias("row_no", "row")
    )
    sorted_rows = rows.sortWithinPartitions(*by, "month_label", "row_no").select(
        *by, "row"
    )
    export(out, name, sorted_rows.write.partitionBy(*by).options(**RAW_CSV_OPTIONS).csv)
    return numbered_cells
