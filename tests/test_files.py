"""Tests for vendor file ingestion, bad record quarantine and CSV exports."""

import csv
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from factorloom.plans import ingest, ingest_sql, panels, portfolios, scores
from factorloom.plans.settings import FileSettings
from factorloom.sources import factor_files, matrices
from factorloom.sources.tables import OutputFolder
from tests import made_up
from tests.support import (
    assert_same_rows,
    to_pandas,
    read_matrices,
    settings,
    sql,
    stored,
)


def write_text(path: Path, lines, line_ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())


def get_export_folder(spark, out_dir, table_name) -> Path:
    return Path(OutputFolder.at(spark, out_dir).table(table_name).latest_folder())


@pytest.mark.parametrize(
    "name, job, statement",
    [
        ("factor_lines", ingest.load_factor_files, ingest_sql.FACTOR_ROWS),
        ("return_lines", ingest.load_return_matrix, ingest_sql.RETURN_CELLS),
    ],
    ids=["factors", "returns"],
)
def test_text_files_with_many_input_splits_match_line_tables(
    spark, tiny_dir, tmp_path, name, job, statement
):
    lines = sql(f"SELECT * FROM {name} ORDER BY file_id, line_no", tiny_dir)
    file_id_map = {
        file_id: new_id for new_id, file_id in enumerate(lines.file_id.unique(), 1)
    }
    for file_id, file_lines in lines.groupby("file_id"):
        write_text(
            tmp_path / name / f"{file_id}.csv",
            file_lines.line,
            "\r\n" if file_id % 2 else "\n",
        )
    expected = sql(statement, tiny_dir)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": (
                2000 if name == "return_lines" else 20000
            )
        },
    ):
        assert_same_rows(
            job(spark, str(tmp_path)),
            expected.assign(file_id=expected.file_id.map(file_id_map)),
        )


def test_malformed_header_does_not_affect_other_files(spark, tmp_path):
    # Synthetic exports with malformed headers: a trailing comma, a missing name, a duplicate name. The last is valid.
    header = ",".join(factor_files.STANDARD_LAYOUT.fields)
    headers = [
        header + ",",
        header.replace("F05", "Value"),
        header.replace("F02", "F01"),
        header,
    ]
    lines = []
    for file_id, file_header in enumerate(headers, 1):
        file_lines = [
            "Export",
            "",
            "",
            "",
            file_header,
            f"A,Name,1/30/2004,ID0000{file_id},X," + ",".join(map(str, range(24))),
        ]
        write_text(tmp_path / "text" / "factor_lines" / f"{file_id}.csv", file_lines)
        lines += [
            (file_id, line_no, text) for line_no, text in enumerate(file_lines, 1)
        ]
    text_dir = str(tmp_path / "text")
    table_dir = made_up.write_tables(tmp_path / "tables", {"factor_lines": lines})
    df = to_pandas(ingest.load_factor_files(spark, text_dir)).sort_values("file_id")
    assert_same_rows(df, sql(ingest_sql.FACTOR_ROWS, table_dir))
    assert_same_rows(
        ingest.audit_factor_files(spark, text_dir),
        sql(ingest_sql.FACTOR_FILE_AUDIT, table_dir),
    )
    np.testing.assert_equal(
        df[["f01", "f02", "f05"]].values,
        [[2, 3, 6], [2, 3, np.nan], [2, np.nan, 6], [2, 3, 6]],
    )


def test_supports_custom_factors_and_date_formats(spark, tmp_path):
    # A synthetic export with an unquoted comma, a non-numeric value and a blank line.
    preamble = [
        "Factor export",
        "",
        "",
        "",
        "Symbol,Company Name,DATE,SEDOL,FS_ID,RETURN,CTEF,Book/Price",
    ]
    body = [
        "AAA,Alpha,1/30/2004,0012345,X1,55,40,",
        "",
        "BBB,Beta, Inc.,20040227,B000017,X2,bad,61,0.5",
    ]
    write_text(tmp_path / "factor_lines" / "export.csv", preamble + body)
    write_text(
        tmp_path / "return_lines" / "matrix.csv", ["Date,B00001", "27.02.2004,0.5"]
    )
    config = FileSettings(
        factors=("Book/Price",), date_formats=("M/d/yyyy", "yyyyMMdd", "dd.MM.yyyy")
    )
    assert ingest.load_return_matrix(
        spark, str(tmp_path), settings=config
    ).first().month_end == date(2004, 2, 29)
    df = ingest.load_factor_files(spark, str(tmp_path), settings=config)
    assert df.columns[-1] == "f_book_price"
    assert sorted(df.collect()) == [
        ("0012345", date(2004, 1, 31), "001234", 1, 6, 55.0, 40.0, None),
        ("B000017", date(2004, 2, 29), "B00001", 1, 8, None, 61.0, 0.5),
    ]


def test_loads_return_matrix_with_tens_of_thousands_of_columns(spark, tmp_path):
    asset_ids = range(30000)
    lines = [
        "Date," + ",".join(f"{n:06}" for n in asset_ids),
        "1/30/2004," + ",".join(str(n) for n in asset_ids),
    ]
    write_text(tmp_path / "return_lines" / "wide.csv", lines)
    cells = to_pandas(ingest.load_return_matrix(spark, str(tmp_path)))
    assert (
        len(cells) == len(asset_ids) and (cells.asset_id.astype(int) == cells.ret).all()
    )


def test_benchmark_columns_are_resolved_by_header_name(spark, tmp_path):
    # Synthetic files with the date column in the middle, a trailing comma, and duplicate and missing columns.
    write_text(
        tmp_path / "bench_rows" / "a.csv",
        ["emerging,date_text,large_cap,emerging,", "0.1,20040130,0.3,0.9,"],
    )
    write_text(
        tmp_path / "bench_rows" / "b.csv",
        ['"Large Cap",Date', "0.5,20040227", "0.6,2004-03-31"],
    )
    df = ingest.load_benchmarks(spark, str(tmp_path), tmp_path / "out").dropna()
    assert sorted(df.collect()) == [
        (1, 2, "emerging", date(2004, 1, 30), 0.1),
        (1, 2, "large_cap", date(2004, 1, 30), 0.3),
        (2, 2, "large_cap", date(2004, 2, 27), 0.5),
    ]
    assert stored(
        spark, tmp_path / "out", "rejected_benchmark_rows"
    ).date_text.tolist() == ["2004-03-31"]
    small_cap_config = FileSettings(benchmarks=("Small Cap",))
    with pytest.raises(ValueError, match="small_cap"):
        ingest.load_benchmarks(spark, str(tmp_path), settings=small_cap_config)
    write_text(tmp_path / "bench_rows" / "c.csv", ["Date,Small Cap", "20040130,0.7"])
    df = ingest.load_benchmarks(
        spark, str(tmp_path), settings=small_cap_config
    ).dropna()
    assert df.collect() == [(3, 2, "small_cap", date(2004, 1, 30), 0.7)]


def test_rejected_factor_lines_are_quarantined_and_load_is_idempotent(
    spark, awkward_dir, tmp_path
):
    status_query = f"SELECT file_id, line_no, fate AS reason, line FROM ({ingest_sql.FACTOR_LINE_STATUSES})"
    rejected = sql(
        f"{status_query} WHERE fate IN ('short', 'no_id', 'bad_date')", awkward_dir
    )
    for _ in range(2):
        df = ingest.load_factor_files(spark, awkward_dir, tmp_path)
        assert_same_rows(stored(spark, tmp_path, "factors"), df.drop("f22"))
        assert_same_rows(stored(spark, tmp_path, "rejected_factor_lines"), rejected)


def test_invalid_return_cells_are_quarantined(spark, awkward_dir, tmp_path):
    loaded = to_pandas(ingest.load_return_matrix(spark, awkward_dir, tmp_path))
    rejected = stored(spark, tmp_path, "rejected_return_cells")
    assert (
        set(rejected.text) == {"nan", "halted", "1.2%", "1e999"}
        and rejected.merge(loaded).empty
    )


def test_feed_is_written_without_empty_columns(spark, awkward_dir, tmp_path):
    panels.drop_empty_columns(spark, awkward_dir, tmp_path)
    expected = spark.read.parquet(f"{awkward_dir}/factor_panel.parquet").drop("f22")
    actual = OutputFolder.at(spark, tmp_path).table("feed").read()
    assert (actual.columns, actual.count()) == (expected.columns, expected.count())
    assert expected.exceptAll(actual).isEmpty()


def test_repair_writes_valid_csv_and_is_idempotent(spark, awkward_dir, tmp_path):
    repaired = ingest.repair_factor_lines(spark, awkward_dir, tmp_path)
    lines = to_pandas(repaired).query("file_id == 1").dropna().sort_values("line_no")
    part_files = sorted(
        (get_export_folder(spark, tmp_path, "repaired_files") / "file_id=1").glob(
            "part-*"
        )
    )
    header, *written = "".join(
        path.read_text(encoding="utf-8") for path in part_files
    ).splitlines()
    assert header.startswith("Symbol") and written == lines.repaired.tolist()
    assert [(len(row), row[1]) for row in csv.reader(written)] == [
        (29, name) for name in lines.company_name
    ]
    assert (
        len(stored(spark, tmp_path, "rejected_factor_lines"))
        == repaired.where("n_pieces < 29").count()
    )
    repaired_twice = factor_files.repair_lines(
        repaired.dropna().selectExpr("file_id", "line_no", "repaired as line")
    )
    assert repaired_twice.where("repaired != line").isEmpty()


@pytest.mark.parametrize("in_parts", [False, True])
def test_weight_matrices_round_trip_and_replace_previous_export(
    spark, awkward_dir, tiny_dir, tmp_path, request, in_parts
):
    if in_parts:
        request.getfixturevalue("small_blocks")
    previous_cells = to_pandas(
        portfolios.export_weight_matrix(spark, tiny_dir, tmp_path)
    )
    cells = portfolios.export_weight_matrix(spark, awkward_dir, tmp_path)
    export_dir = tmp_path / "weight_matrices"
    written = read_matrices(export_dir, "portfolio_id").rename(
        columns={"cell_value": "weight"}
    )
    assert (
        len(list(export_dir.rglob("*.csv"))) > written.portfolio_id.nunique()
    ) == in_parts
    assert_same_rows(cells, written, tolerance=0)
    np.testing.assert_allclose(
        written.groupby(["portfolio_id", "month_label"]).weight.sum(), 1
    )
    (archive_dir,) = (tmp_path / "_earlier_exports").iterdir()
    assert len(read_matrices(archive_dir, "portfolio_id")) == len(previous_cells)


def test_matrix_headers_support_asset_ids_with_special_characters(spark, tmp_path):
    rows = [
        ("one", "2004-01", asset, 0.5)
        for asset in [" padded ", '"q', "a,b", 'x\n"y', "back\\slash", "#"]
    ]
    cells = spark.createDataFrame(
        rows, "owner string, month_label string, asset_id string, cell_value double"
    )
    matrices.write_matrices(cells, ["owner"], OutputFolder.at(spark, tmp_path), "odd")
    assert_same_rows(
        cells, read_matrices(tmp_path / "odd", "owner").drop(columns="col_no")
    )


def test_prediction_matrices_contain_mean_of_distinct_outcomes(
    spark, awkward_dir, tmp_path
):
    cells = to_pandas(scores.export_prediction_matrix(spark, awkward_dir, tmp_path))
    carried_forward = to_pandas(scores.carry_leavers(spark, awkward_dir)).dropna(
        subset="outcome"
    )
    carried_forward["month_label"] = [
        f"{month:%Y-%m}" for month in carried_forward.new_month
    ]
    groups = carried_forward.groupby(
        ["strategy_id", "month_end", "asset_id", "month_label"], as_index=False
    )
    expected = groups.agg(cell_value=("outcome", lambda values: values.unique().mean()))
    assert_same_rows(cells, expected[list(cells)])
    written = read_matrices(tmp_path / "prediction_matrices", "strategy_id").drop(
        columns="col_no"
    )
    assert_same_rows(cells[list(written)], written, 0)
