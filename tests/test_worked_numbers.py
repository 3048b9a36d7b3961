"""Small test cases with hand-calculated expected results."""

from datetime import date

import pandas as pd
import pytest

from factorloom.plans import ingest, scores, series
from factorloom.sources import matrices
from tests import made_up
from tests.made_up import MONTHS
from tests.support import assert_same_rows, to_pandas, stored


def write_single_series(data_dir, returns) -> str:
    return made_up.write_tables(
        data_dir,
        {"series_returns": [(n, 1, MONTHS[n], ret) for n, ret in enumerate(returns)]},
    )


def test_drawdowns_on_returns_and_on_wealth(spark, tmp_path):
    drawdowns = series.max_drawdowns(
        spark, write_single_series(tmp_path, [0.1, -0.2, 0.05, -0.1])
    ).first()
    assert (drawdowns.max_drawdown, drawdowns.max_wealth_drawdown) == pytest.approx(
        (0.30, 0.244)
    )


def test_growth_skips_null_returns_and_stays_zero_after_total_loss(spark, tmp_path):
    periods = series.series_growth(
        spark, write_single_series(tmp_path, [0.1, None, -1.0, 0.5])
    ).orderBy("ret_date")
    assert [period.growth for period in periods.collect()] == [1.1, None, 0, 0]


def test_matrix_cell_is_mean_of_distinct_values(spark):
    rows = [
        (1, MONTHS[0], MONTHS[1], "ALPHA_", value) for value in (1.0, 1.0, 4.0, None)
    ]
    carried_df = spark.createDataFrame(
        rows, "owner int, month_end date, new_month date, asset_id string, value double"
    )
    (cell,) = matrices.build_carried_cells(carried_df, ["owner"], "value").collect()
    assert (cell.month_label, cell.cell_value) == ("2002-11", 2.5)


def test_preview_contains_first_five_months_per_strategy(spark, awkward_dir, tmp_path):
    monthly = to_pandas(
        scores.selected_outcome_growth(spark, awkward_dir, tmp_path)
    ).sort_values("month_end")
    monthly["month_no"] = monthly.groupby("strategy_id").cumcount() + 1
    assert monthly.month_no.max() > 5
    assert_same_rows(stored(spark, tmp_path, "preview"), monthly[monthly.month_no <= 5])


def test_forecast_ic_is_null_for_constant_returns_with_duplicates(spark, tmp_path):
    assets = ["ALPHA_", "BRAVO_", "DELTA_"]
    tables = {
        "model_scores": [
            (1, MONTHS[0], f"{asset}1", float(score), 50.0)
            for score, asset in enumerate(assets)
        ],
        "asset_returns": [
            (asset, MONTHS[1], 0.1, MONTHS[2])
            for asset in [*assets, "DELTA_", "DELTA_"]
        ],
    }
    (ic_row,) = scores.score_forecast_ic(
        spark, made_up.write_tables(tmp_path, tables)
    ).collect()
    assert (ic_row.n, ic_row.forecast_ic) == (3, None)


def test_date_is_counted_under_first_format_that_parses(spark, tmp_path):
    texts = [
        "3/4/2005",
        " 3/4/2005 ",
        "13/4/2005",
        "00010101",
        "20050228",
        "2005/1/2",
        "2005-02-29",
        "00000101",
        None,
    ]
    data_dir = made_up.write_tables(
        tmp_path, {"bench_rows": [(7, n, text) for n, text in enumerate(texts)]}
    )
    expected = [
        ("M/d/yyyy", 2, 1, date(2005, 3, 4), date(2005, 3, 4)),
        ("d/M/yyyy", 1, 1, date(2005, 4, 13), date(2005, 4, 13)),
        ("yyyyMMdd", 2, 2, date(1, 1, 1), date(2005, 2, 28)),
        ("yyyy/M/d", 1, 1, date(2005, 1, 2), date(2005, 1, 2)),
        ("none", 3, 0, None, None),
    ]
    report = ingest.date_format_report(spark, data_dir)
    assert_same_rows(
        report,
        pd.DataFrame([("bench", 7, *row) for row in expected], columns=report.columns),
    )
