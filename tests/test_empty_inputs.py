"""Tests that jobs handle empty tables and a panel whose features are all null."""

from datetime import date

import pytest

from factorloom.plans import models
from factorloom.plans.catalog import JOBS
from tests import made_up
from tests.support import to_pandas, precompute_job_runs


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    return precompute_job_runs(
        request, spark, made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
    )


def test_models_without_features_predict_a_constant(spark, tmp_path):
    rows = [
        (n, date(2010, 1, 1), "ALPHA_1", month, 10.0)
        for n, month in enumerate(made_up.MONTHS[:7])
    ]
    metrics = to_pandas(
        models.model_comparison(
            spark, made_up.write_tables(tmp_path, {"factor_panel": rows})
        )
    )
    assert dict(zip(metrics.model, metrics.mae)) == {"ols": 10, "forest": 0, "svr": 0}
