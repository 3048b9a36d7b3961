"""Test quoted CSV parsing against equivalent unquoted input and Python's CSV writer."""

import csv
import io
import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from factorloom import __main__ as command_line
from factorloom.plans import ingest, ingest_sql, study
from factorloom.plans.settings import FileSettings, StudySettings
from factorloom.sources.benchmark_files import parse_benchmark_lines
from factorloom.sources.factor_files import STANDARD_LAYOUT
from factorloom.sources.text_files import parse_fields
from tests import made_up
from tests.support import assert_same_rows, to_pandas, sql, stored

QUOTED_SETTINGS = FileSettings(quoted=True)


def format_csv_line(fields, quoting=csv.QUOTE_ALL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def read_fields(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    return [
        row[0] for row in df.select(parse_fields(col("line"), quoted=True)).collect()
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
def test_csv_writer_output_round_trips(spark, quoting):
    rng = random.Random(0)
    widths = [*[1, 2, 3, 7] * 100, 20_000]
    rows = [
        ["".join(rng.choices('a,"\\ é', k=rng.randrange(6))) for _ in range(width)]
        for width in widths
    ]
    rows.append(['",' * 100_000])
    expected = [[field.strip(" ") for field in row] for row in rows]
    assert (
        read_fields(spark, [format_csv_line(row, quoting) for row in rows]) == expected
    )


def test_quotes_are_literal_unless_they_enclose_whole_field(spark):
    lines = ['"Best" Corp,1', '5" disks,"x', ' "a,b" ,', ""]
    assert read_fields(spark, lines) == [
        ['"Best" Corp', "1"],
        ['5" disks', '"x'],
        ["a,b", ""],
        [""],
    ]


def test_quoted_commas_do_not_shift_benchmark_columns(spark):
    fields = [
        ["Note, if any", "Date", "Large, Cap"],
        ["", "20040130", "0.1"],
        ["late, new, final", "20040227", "2"],
    ]
    lines = [
        (1, line_no, format_csv_line(row)) for line_no, row in enumerate(fields, 1)
    ]
    df = parse_benchmark_lines(
        spark.createDataFrame(lines, "file_id long, line_no long, line string"),
        ["large_cap"],
    )
    assert sorted(df.collect()) == [(1, 2, "20040130", 0.1), (1, 3, "20040227", 2.0)]


@pytest.fixture(scope="module")
def twins(awkward_dir, tmp_path_factory):
    """Write the same input as unquoted tables and as fully quoted CSV files, and return both directories."""
    base_dir = tmp_path_factory.mktemp("quoted")
    tables = {}
    for name in ("factor_lines", "return_lines"):
        lines_sql = f"SELECT dense_rank() OVER (ORDER BY file_id) AS file, line_no, line FROM {name} ORDER BY ALL"
        (base_dir / name).mkdir()
        tables[name] = []
        for file_id, file_rows in sql(lines_sql, awkward_dir).groupby("file"):
            tables[name] += [
                (file_id, line_no, line)
                for line_no, line in enumerate(file_rows.line, 1)
            ]
            rows = [
                line.split(",") if len(line) > 1 else [line] for line in file_rows.line
            ]
            if name == "factor_lines":
                rows = [
                    [row[0], ",".join(row[1:-27]), *row[-27:]] if len(row) > 29 else row
                    for row in rows
                ]
            text = "".join(
                (format_csv_line(row) if len(row) > 1 else row[0]) + "\r\n"
                for row in rows
            )
            (base_dir / name / f"{file_id:03}.csv").write_bytes(text.encode())
    return made_up.write_tables(base_dir / "plain", tables), str(base_dir)


def test_quoted_and_unquoted_inputs_load_identically(spark, twins, tmp_path):
    plain_dir, quoted_dir = twins
    command_line.main(
        [
            "load_stock_months",
            "--quoted",
            "--data",
            quoted_dir,
            "--out",
            str(tmp_path / "quoted"),
        ]
    )
    assert_same_rows(
        stored(spark, tmp_path, "quoted/stock_months"),
        sql(ingest_sql.STOCK_MONTHS, plain_dir),
    )
    assert_same_rows(
        ingest.audit_factor_files(spark, quoted_dir, QUOTED_SETTINGS),
        sql(ingest_sql.FACTOR_FILE_AUDIT, plain_dir),
    )
    ingest.load_stock_months(spark, plain_dir, tmp_path / "plain")
    for name in ("rejected_factor_lines", "rejected_return_cells"):
        outputs = (
            stored(spark, tmp_path, f"{run}/{name}") for run in ("quoted", "plain")
        )
        actual, expected = (
            rows.drop(columns="line", errors="ignore") for rows in outputs
        )
        assert len(expected)
        assert_same_rows(actual, expected)


def test_quote_parsing_is_disabled_by_default(spark, twins):
    assert ingest.load_factor_files(spark, twins[1]).isEmpty()


def test_study_reads_quoted_input(spark, twins):
    plain_dir, quoted_dir = twins
    expected = to_pandas(study.ols_return_backtest(spark, plain_dir))
    assert len(expected)
    assert_same_rows(
        study.ols_return_backtest(
            spark, quoted_dir, settings=StudySettings(quoted=True)
        ),
        expected,
    )


def test_parses_line_with_quoted_fields_and_unquoted_commas(spark, tmp_path):
    # Synthetic company names, mapping each raw CSV field to its expected parsed value.
    company_names = {
        '"Ash, ""Elm"" Ltd "': 'Ash, "Elm" Ltd',
        'Oak, "Fir", Inc': 'Oak, "Fir", Inc',
        "Yew\\": "Yew\\",
        '""': "",
    }
    numeric_fields = ",".join(['"1.5"', '"1,5"', *["2"] * 22])
    data_lines = [
        f'"A,B",{name},"1/30/2004",ID0000{i},X,{numeric_fields}'
        for i, name in enumerate(company_names)
    ]
    files = {
        "factor_lines": [
            "",
            "",
            "",
            "",
            ",".join(STANDARD_LAYOUT.fields).replace("DATE", '"DATE"'),
            *data_lines,
        ],
        "return_lines": [
            'Date,"ID0000"',
            '"2004-01-30",0.1',
            '1/31/2004,"0.3"',
            '"1/31/2004","0,5"',
        ],
    }
    tables = {
        name: [(1, line_no, line) for line_no, line in enumerate(lines, 1)]
        for name, lines in files.items()
    }
    df = ingest.load_stock_months(
        spark, made_up.write_tables(tmp_path, tables), settings=QUOTED_SETTINGS
    )
    actual = df.orderBy("line_no").select(
        "company_name", "month_end", "ret_score", "ctef", "n_returns", "ret"
    )
    assert actual.collect() == [
        (name, date(2004, 1, 31), 1.5, None, 2, 0.2) for name in company_names.values()
    ]
