"""Small synthetic input tables for tests, with a range of deliberately injected data quality issues."""

import math
from datetime import date, timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from factorloom.sources.factor_files import STANDARD_LAYOUT
from factorloom.sources.inputs import SCHEMAS

MONTHS = [day.date() for day in pd.date_range("2002-10-31", "2005-04-30", freq="ME")]
SKEWED_MONTH = date(2004, 10, 31)
SECURITIES = [f"00E{i:03}1" for i in range(18)] + ["00E0002", "00e0001", "É0", 'A,"B']
ASSETS = sorted({security[:6] for security in SECURITIES})
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]
ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "array<string>": pa.list_(pa.string()),
}


def write_parquet(path: Path, table_name: str, rows: list) -> None:
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_parquet(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def _maybe_corrupt(rng, value, probability, replacements=INVALID_NUMBERS):
    return (
        replacements[rng.integers(len(replacements))]
        if rng.random() < probability
        else value
    )


def _random_date(rng, month):
    return _maybe_corrupt(rng, month - timedelta(int(rng.integers(20))), 0.02, [None])


def _ret(rng):
    return _maybe_corrupt(rng, round(rng.normal(0.01, 0.05), 2), 0.06)


def _generate_observations(rng):
    """Yield (security, month, 24 numeric values). Both targets depend on the previous month's factors."""
    new_securities = [f"NEW{i:03}1" for i in range(150)]
    for security in SECURITIES + new_securities:
        signal = 50.0
        skewed_index = MONTHS.index(SKEWED_MONTH)
        for month in (
            MONTHS
            if security in SECURITIES
            else MONTHS[skewed_index : skewed_index + 2]
        ):
            factors = [
                *rng.integers(0, 101, 17).astype(float),
                *rng.normal(10, 5, 4).round(2),
            ]
            targets = (signal + rng.normal(0, 20, 2)).round(0)
            signal = 0.6 * factors[0] + 0.4 * factors[1]
            if rng.random() > 0.03:
                yield security, month, [
                    _maybe_corrupt(rng, float(x), 0.008) for x in [*targets, *factors]
                ] + [None]
    for month in MONTHS[2:20]:
        yield "ZEROES1", month, [30.0 + month.month] + [0.0] * 22 + [None]
        yield "BLANKS1", month, [10.0 * month.month] + [None] * 23
        for security_id in ("TWINS_1", "TWINS_2", "TWINS_3"):
            nullable_target = None if security_id == "TWINS_3" else 5.0
            yield security_id, month, [
                float(rng.integers(100)),
                nullable_target,
                99.0 - month.month,
            ] + [80.0] * 20 + [None]


def _generate_factor_panel(rng):
    rows = []
    for security, month, values in _generate_observations(rng):
        rows.append(
            (
                _maybe_corrupt(rng, security, 0.02, [None, ""]),
                _random_date(rng, month),
                *values,
            )
        )
        if rng.random() < 0.15:
            rows.append(
                (
                    security,
                    month,
                    _maybe_corrupt(rng, values[0], 0.6, [None, 1.0, 100.0]),
                    *values[1:],
                )
            )
    rows += [rows[3]] * 300
    arrival_dates = [date(2017, 12, 31)] * 30 + [
        date(2018, 1, 1),
        date(2019, 12, 31),
        date(2020, 1, 1),
    ]
    sampled_dates = [arrival_dates[rng.integers(len(arrival_dates))] for _ in rows]
    # All rows in the last two months arrive late; the other months from 2004 on have no late-arriving rows.
    load_dates = [
        (
            day
            if not row[1] or row[1] < date(2004, 1, 1)
            else arrival_dates[-1 if row[1] > MONTHS[-3] else 0]
        )
        for day, row in zip(sampled_dates, rows)
    ]
    return [
        (int(row_id), day, *row)
        for row_id, day, row in zip(rng.permutation(len(rows)), load_dates, rows)
    ]


def _generate_factor_lines(rng):
    fields = STANDARD_LAYOUT.fields
    shuffled_fields = [*fields[:2], *rng.permutation(fields[2:])]
    headers = {
        1: fields,
        2: shuffled_fields,
        3: fields,
        4: [*fields[:-1], "F01"],
        5: fields,
        6: fields[:3],
    }
    company_names = [
        "Plain Corp",
        "Comma, Inc.",
        '"Quoted, ""Q"" Ltd"',
        "Ünï, Sons, & Co" + ", x" * 400,
        '"',
        "",
    ]
    edge_case_values = [
        "NA",
        "nan",
        "#N/A",
        "--",
        "1d",
        "0x10",
        "1e999",
        "Infinity",
        "1 2",
        "\t3",
    ]
    edge_case_values += [" -1.5e1 ", "+.5", "7."]
    invalid_dates = [
        "2/30/2004",
        "2004-1-31",
        "31/1/2004",
        "1/31/04",
        "0000-01-31",
        "2004-01-31T00",
        "",
    ]
    files = {
        file_id: ["Export", "", "a,b", "x", " , ".join(header)]
        for file_id, header in headers.items()
    }
    for security, month, values in _generate_observations(rng):
        for file_id in [1 + int(rng.random() < 0.3)] + [
            n for n in (3, 4, 5, 6) if rng.random() < 0.03
        ]:
            date_str = (
                month.isoformat()
                if rng.random() < 0.5
                else f"{month.month}/{month.day - 20}/{month.year}"
            )
            raw_values = [
                (
                    ""
                    if x is None
                    else _maybe_corrupt(
                        rng, str(x + (file_id > 2)), 0.004, edge_case_values
                    )
                )
                for x in values
            ]
            padded_id = f" {security[:7]}".replace(",", "")
            keys = [
                _maybe_corrupt(rng, date_str, 0.03, invalid_dates),
                _maybe_corrupt(rng, padded_id, 0.02, [" "]),
            ]
            record = dict(
                zip(
                    fields,
                    [
                        "SYM",
                        company_names[rng.integers(len(company_names))],
                        *keys,
                        "Q1",
                        *raw_values,
                    ],
                )
            )
            line = ",".join(
                record[name] for name in (shuffled_fields if file_id == 2 else fields)
            )
            corrupt_variants = [
                [line, line],
                [line[:40]],
                ["", line, ","],
                [",".join(fields)],
            ]
            files[file_id] += _maybe_corrupt(rng, [line], 0.08, corrupt_variants)
    lines = [
        (file_id, *numbered_line)
        for file_id, file_lines in files.items()
        for numbered_line in enumerate(file_lines, 1)
    ]
    return [line for line in lines if line[:2] != (5, 5)]


def _generate_return_lines(rng):
    csv_safe_assets = [asset for asset in ASSETS if "," not in asset]
    headers = {
        1: csv_safe_assets[:12],
        2: [*csv_safe_assets[10:], "", csv_safe_assets[11], "TWINS_"],
        3: csv_safe_assets[:2],
    }
    edge_case_values = [
        "",
        " ",
        "NA",
        "NaN",
        "nan",
        "halted",
        "1.2%",
        "1e999",
        " 2e-2 ",
        "-1",
    ]
    rows = []
    for file_id, assets in headers.items():
        lines = ["Date, " + ",".join(assets), "", "  ", ",,"]
        for month in [*MONTHS, MONTHS[-3]]:
            fields = [_maybe_corrupt(rng, f" {month}", 0.05, ["soon", "13/1/2004"])]
            fields += [
                _maybe_corrupt(
                    rng, f"{rng.normal(0.01, 0.05):.4f}", 0.15, edge_case_values
                )
                for _ in assets
            ]
            lines.append(
                ",".join(
                    _maybe_corrupt(
                        rng, fields, 0.2, [fields[:-2], [*fields, "0.5", "bad"]]
                    )
                )
            )
        rows += [
            (file_id, line_number, line) for line_number, line in enumerate(lines, 1)
        ]
    return [row for row in rows if row[:2] != (3, 1)]


def _generate_bench_rows(rng):
    invalid_dates = [
        None,
        "",
        "2004013",
        " 20040130",
        "20040230",
        "20040130\n",
        "２００４０１３０",
        "00000101",
    ]
    raw_dates = [
        _maybe_corrupt(
            rng, f"{MONTHS[rng.integers(len(MONTHS))]:%Y%m%d}", 0.1, invalid_dates
        )
        for _ in range(260)
    ]
    rows = [
        (1 + n // 230, n, date_str, _ret(rng), _ret(rng), _ret(rng))
        for n, date_str in enumerate(raw_dates)
    ]
    sparse_rows = [
        (3, 1, "20040130", 0.1, None, 0.2),
        (3, 2, "20040227", 0.1, None, None),
    ]
    return rows + sparse_rows + [(4, 1, "?", 0, 0, 0)]


def _generate_asset_returns(rng):
    keys = [
        key
        for key in product(ASSETS[1:], MONTHS)
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    rows = [
        (
            _maybe_corrupt(rng, asset, 0.02, [None]),
            _random_date(rng, month),
            _ret(rng),
            month,
        )
        for asset, month in keys
    ]
    total_loss_rows = [
        ("DOOMED", month, ret, month)
        for month, ret in zip(MONTHS, [0.1, None, -2.5, 0.2, -1.0, 0.5])
    ]
    return (
        rows + total_loss_rows + [(ASSETS[3], SKEWED_MONTH, 0.25, SKEWED_MONTH)] * 300
    )


def _generate_series_returns(rng):
    rows = [
        (max(1, n // 30 - 9), _random_date(rng, MONTHS[n % 3]), _ret(rng))
        for n in range(500)
    ]
    rows += [(1, MONTHS[1], 0.0)] * 100 + [
        (1, MONTHS[1], -0.0),
        (1, MONTHS[2], -1.0),
        (1, MONTHS[0], -2.5),
    ]
    edge_case_series = [
        [0.1, None, -1.0, 0.5],
        [0.1, -0.2, 0.05, -0.1],
        [0.003] * 5,
        [0.0] * 3,
        [None],
        [0.2],
        [-3.0],
    ]
    rows += [
        (100 + n, month, ret)
        for n, returns in enumerate(edge_case_series)
        for month, ret in zip(MONTHS, returns)
    ]
    return [
        (int(row_id), *row) for row_id, row in zip(rng.permutation(len(rows)), rows)
    ]


def _generate_model_scores(rng):
    keys = [*product([1], MONTHS, SECURITIES), *product([2], MONTHS[::3], SECURITIES)]
    keys += [(1, SKEWED_MONTH, f"NEW{i // 2:03}{i % 2}") for i in range(500)]
    rows = [
        (
            strategy,
            _random_date(rng, month),
            _maybe_corrupt(rng, security, 0.02, [None, ""]),
            _maybe_corrupt(rng, float(rng.integers(60)), 0.04),
            _maybe_corrupt(rng, float(rng.integers(100)), 0.04),
        )
        for strategy, month, security in keys
    ]
    rows += rows[:40] + [(3, MONTHS[0], "ALONE_1", 1.0, 2.0)]
    rows += [(3, MONTHS[1], security, 5.0, 0.1) for security in SECURITIES]
    for month, outcome in zip(MONTHS, [4.0, -2.0, 6.0, 0.0, 3.0, 9.0]):
        rows += [(4, month, "DOOMED1", 9.0, outcome), (4, month, "OTHER_1", 1.0, 1.0)]
    return rows


def _generate_pick_lists(rng):
    def sample_picks():
        return [
            _maybe_corrupt(rng, str(asset), 0.05, [None, ""])
            for asset in rng.choice(ASSETS, rng.integers(16))
        ]

    keys = [
        (portfolio, month)
        for portfolio in (1, 2, 3)
        for month in [*MONTHS[::portfolio], *MONTHS[:3]]
    ]
    rows = [
        (
            portfolio,
            _random_date(rng, month),
            _maybe_corrupt(rng, sample_picks(), 0.04, [None]),
        )
        for portfolio, month in keys
    ]
    rows += [(1, SKEWED_MONTH, [f"NEW{i:03}" for i in range(200)])] * 2
    rows += [(4, month, ["DOOMED"]) for month in MONTHS[:7]]
    rows += [(5, MONTHS[1], ["DOOMED"]), (6, MONTHS[0], ["NOBODY"])]
    return [(list_id, *row) for list_id, row in enumerate(rows)]


def _generate_linear_models(rng):
    terms_by_model = {
        "plain": ["f01", "f18", "ctef", "ret_score"],
        "empty": ["f01", "f22"],
        "unknown": ["F01", "row_id"],
    }
    rows = [
        (model, month, term, rng.normal())
        for model in terms_by_model
        for month in MONTHS[::2]
        for term in terms_by_model[model]
    ]
    return rows + [
        ("broken", MONTHS[1], "f02", math.nan),
        ("midmonth", date(2003, 1, 15), "f02", 1.0),
    ]


def generate_edge_case_tables() -> dict[str, list]:
    rng = np.random.default_rng(7)
    return {
        "factor_lines": _generate_factor_lines(rng),
        "return_lines": _generate_return_lines(rng),
        "bench_rows": _generate_bench_rows(rng),
        "factor_panel": _generate_factor_panel(rng),
        "asset_returns": _generate_asset_returns(rng),
        "series_returns": _generate_series_returns(rng),
        "model_scores": _generate_model_scores(rng),
        "pick_lists": _generate_pick_lists(rng),
        "portfolios": [
            (1, "Wide", 1),
            (2, "Wide", 101),
            (3, None, None),
            (4, "Ruin", 100),
            (9, "Idle", 1),
        ],
        "linear_models": _generate_linear_models(rng),
    }
