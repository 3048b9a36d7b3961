"""The study under other settings, and what its strategies would trade, against pandas."""

import json
from datetime import date

import numpy as np
import pandas as pd
import pytest

from factorloom import __main__ as command_line
from factorloom.plans import ingest_sql, study
from factorloom.plans.settings import Experiment
from tests import brute_force
from tests.support import sql, stored


@pytest.fixture(scope="module")
def factors(awkward_dir):
    return sql(ingest_sql.FACTOR_ROWS, awkward_dir)


def expected_linear_run(data_dir, experiment: Experiment) -> dict:
    df = brute_force.prepared(sql(ingest_sql.FACTOR_ROWS, data_dir), experiment.target)
    test_month = min(
        brute_force.add_months(experiment.holdout_start, experiment.holdout_months),
        df.month_end.max(),
    )
    train, test = brute_force.split(df, experiment.holdout_start, test_month)
    picks = brute_force.select_picks(df, experiment.start, experiment.end).query(
        "is_final"
    )
    backtest = brute_force.backtest(picks, sql(ingest_sql.RETURN_CELLS, data_dir))
    fold_months = sorted(
        {
            month
            for _, month, _, _ in brute_force.walk_forward(
                df, experiment.start, experiment.end
            )
        }
    )
    return (
        {
            "status": "ok",
            "test_month": test_month,
            "n_train": len(train),
            "n_test": len(test),
        }
        | brute_force.errors(
            brute_force.predicted(train, test, brute_force.select_top_features(df))
        )
        | {
            "n_folds": len(fold_months),
            "first_month": fold_months[0],
            "last_month": fold_months[-1],
        }
        | {
            "final_growth": backtest.growth.dropna().iloc[-1],
            "ic": backtest.ic[0],
            "p_value": backtest.p_value[0],
        }
    )


@pytest.mark.parametrize(
    "setting, message",
    [
        ({"target": "price"}, "target must be one of"),
        ({"filling": "mean"}, "filling must be one of"),
        ({"start": "2004-01-01"}, "start must be a date"),
        ({"end": date(2000, 1, 1)}, "must come before"),
        ({"holdout_months": 0}, "at least 1"),
        ({"date_formats": ("yy-MM-dd",)}, "date format needs"),
        ({"date_formats": ()}, "one date format"),
    ],
)
def test_rejects_invalid_settings(setting, message):
    with pytest.raises(ValueError, match=message):
        Experiment(**setting)


def test_cli_reports_invalid_settings(capsys):
    with pytest.raises(SystemExit):
        command_line.main(
            ["run_study", "--data", "in", "--out", "out", "--start", "2030-01-01"]
        )
    assert "must come before" in capsys.readouterr().err
