"""End-to-end tests from raw files to backtests, checked against a pandas reference implementation."""

import math
from datetime import date

import pandas as pd
import pytest

from factorloom.operators import panel as panel_steps
from factorloom.plans import ingest_sql, panels_sql, point_in_time, study
from factorloom.plans.settings import STANDARD_STUDY, StudySettings
from factorloom.sources.inputs import PANEL_VALUE_COLUMNS
from tests import brute_force, made_up
from tests.brute_force import KEY_COLUMNS
from tests.support import (
    Stopped,
    assert_same_rows,
    to_pandas,
    read_matrices,
    sql,
    inject_write_failure,
    stored,
)


@pytest.fixture(scope="module")
def prepared(awkward_dir):
    panel = sql(ingest_sql.FACTOR_ROWS, awkward_dir)
    return {
        target: brute_force.prepared(panel, target) for target in ("ret_score", "ctef")
    }


@pytest.fixture(scope="module")
def returns(awkward_dir):
    return sql(ingest_sql.RETURN_CELLS, awkward_dir)


@pytest.fixture(scope="module")
def scored(spark, awkward_dir):
    jobs = {"forest": study.forest_backtest, "svr": study.svr_backtest}
    return {name: to_pandas(job(spark, awkward_dir)) for name, job in jobs.items()}


def expected_linear_backtest(panel, returns):
    return brute_force.backtest(
        brute_force.select_picks(panel).query("is_final"), returns
    )


def test_prepare_panel(spark, awkward_dir, prepared, tmp_path):
    columns = ["target", *KEY_COLUMNS, "asset_id", "label", *PANEL_VALUE_COLUMNS]
    expected = pd.concat(prepared, names=["target"]).reset_index(0)[columns]
    assert_same_rows(study.prepare_panel(spark, awkward_dir, tmp_path), expected)
    for target, panel in prepared.items():
        selected_features = stored(spark, tmp_path, f"{target}/features")
        assert sorted(selected_features.feature) == brute_force.select_top_features(
            panel
        )


def test_study_supports_within_month_imputation(spark, awkward_dir):
    pipeline = study.Study.at(
        spark, awkward_dir, None, StudySettings(filling="within_month")
    )
    panel = brute_force.labelled(sql(ingest_sql.FACTOR_ROWS, awkward_dir), "ctef")
    features = brute_force.get_feature_names(panel)
    expected = brute_force.scaled(
        brute_force.impute_missing(panel, features, within_month=True), features
    )
    assert_same_rows(
        pipeline.prepared("ctef").rows.select(*KEY_COLUMNS, *features),
        expected[KEY_COLUMNS + features],
    )


def test_labelling_shuffles_once_and_inputs_are_not_reparsed(spark, tiny_dir, capsys):
    pipeline = study.Study.at(spark, tiny_dir, None, STANDARD_STUDY)
    panel_steps.labelled(pipeline.factors(), "ret_score").explain()
    pipeline.returns().explain()
    plans = capsys.readouterr().out
    assert plans.count("Exchange") == 1 and "split(" not in plans


def test_both_targets_are_labelled_in_one_pass(spark, awkward_dir, monkeypatch):
    pipeline = study.Study.at(spark, awkward_dir, None, STANDARD_STUDY)
    materialize = study.materialize
    calls = []
    monkeypatch.setattr(
        study, "materialize", lambda df: calls.append(df) or materialize(df)
    )
    for target in panel_steps.TARGETS:
        expected = brute_force.labelled(
            sql(ingest_sql.FACTOR_ROWS, awkward_dir), target
        )
        assert_same_rows(
            pipeline.labelled(target).select(*KEY_COLUMNS, "label"),
            expected[[*KEY_COLUMNS, "label"]],
        )
    assert len(calls) == 1


def test_holdout_report(spark, awkward_dir, prepared, tmp_path):
    features = brute_force.select_top_features(prepared["ret_score"])
    train, test = brute_force.split(
        prepared["ret_score"], date(2002, 12, 31), date(2003, 2, 28)
    )
    terms, statistics, diagnostics = brute_force.regression_summary(train, features)
    expected = {
        "test_month": date(2003, 2, 28),
        "n_train": len(train),
        "n_test": len(test),
    }
    expected |= brute_force.errors(brute_force.predicted(train, test, features)) | {
        "fit_r2": statistics["r2"]
    }
    expected |= {name: statistics[name] for name in ("adj_r2", "f_stat", "f_p_value")}

    assert_same_rows(
        study.holdout_report(spark, awkward_dir, tmp_path), pd.DataFrame([expected])
    )
    assert_same_rows(stored(spark, tmp_path, "holdout/terms")[list(terms)], terms, 1e-6)
    assert_same_rows(study.holdout_terms(spark, awkward_dir), terms, 1e-6)
    actual_diagnostics = stored(spark, tmp_path, "holdout/residual_diagnostics")
    assert_same_rows(actual_diagnostics[list(diagnostics)], pd.DataFrame([diagnostics]))


def test_fit_summary_for_earnings_forecasts(spark, sample_dir, tmp_path):
    panel = brute_force.prepared(sql(ingest_sql.FACTOR_ROWS, sample_dir), "ctef")
    train, _ = brute_force.split(panel, date(2004, 9, 30), date(2004, 11, 30))
    terms, statistics, diagnostics = brute_force.regression_summary(
        train, brute_force.select_top_features(panel)
    )
    expected = terms.assign(test_month=date(2004, 11, 30), **(statistics | diagnostics))
    summary = to_pandas(study.ctef_fit_summary(spark, sample_dir, tmp_path))
    assert_same_rows(
        summary.drop(columns=["omnibus", "omnibus_p_value"]), expected, 1e-6
    )
    assert set(summary.omnibus) == set(
        stored(spark, tmp_path, "holdout/residual_diagnostics").omnibus
    )
    assert_same_rows(stored(spark, tmp_path, "holdout/terms")[list(terms)], terms, 1e-6)


def test_picks_use_configured_target_and_cutoff(spark, awkward_dir, prepared):
    picks = to_pandas(
        study.walk_forward_picks(
            spark, awkward_dir, settings=StudySettings(target="ctef", cutoff=90)
        )
    )
    assert_same_rows(
        picks,
        brute_force.select_picks(prepared["ctef"]).query("percentile > 90")[
            list(picks)
        ],
    )


def test_backtest_uses_configured_cutoff_and_return_lag(
    spark, awkward_dir, prepared, returns
):
    picks = brute_force.select_picks(prepared["ret_score"]).query(
        "is_final and percentile > 90"
    )
    previous_months = returns.dropna().month_end.map(
        lambda month: brute_force.add_months(month, -1)
    )
    expected = brute_force.backtest(
        picks, returns.dropna().assign(month_end=previous_months)
    )
    actual = study.ols_return_backtest(
        spark, awkward_dir, settings=StudySettings(cutoff=90, return_lag=1)
    )
    assert_same_rows(actual, expected)


def test_walk_forward_picks_with_skewed_month(
    spark, awkward_dir, prepared, small_blocks, tmp_path
):
    columns = [
        "train_start",
        *KEY_COLUMNS,
        "asset_id",
        "label",
        "prediction",
        "percentile",
        "is_final",
    ]
    expected = brute_force.select_picks(prepared["ret_score"])[columns]
    assert_same_rows(study.walk_forward_picks(spark, awkward_dir, tmp_path), expected)
    holdings = expected.query("is_final")[["month_end", "asset_id"]].drop_duplicates()
    assert_same_rows(stored(spark, tmp_path, "holdings"), holdings)
    assert sorted(stored(spark, tmp_path, "linear_models").test_month) == sorted(
        set(holdings.month_end)
    )


def test_linear_backtest_on_return_scores(spark, sample_dir):
    panel = brute_force.prepared(sql(ingest_sql.FACTOR_ROWS, sample_dir), "ret_score")
    expected = expected_linear_backtest(panel, sql(ingest_sql.RETURN_CELLS, sample_dir))
    assert_same_rows(study.ols_return_backtest(spark, sample_dir), expected)


def test_linear_strategy_growth_curves(spark, awkward_dir, prepared, returns):
    picks = brute_force.select_picks(prepared["ret_score"]).query("is_final")
    labels = picks.groupby("month_end", as_index=False).agg(
        mean_label=("label", "mean")
    )
    labels["label_growth"] = brute_force.growth(labels.mean_label.pct_change())
    realised = (
        brute_force.backtest(picks, returns)
        .set_index("month_end")
        .growth.rename("realised_growth")
    )
    assert_same_rows(
        study.ols_growth_curves(spark, awkward_dir),
        labels.merge(realised.reset_index()),
    )


def test_linear_backtest_on_earnings_forecasts(spark, awkward_dir, prepared, returns):
    assert_same_rows(
        study.ols_ctef_backtest(spark, awkward_dir),
        expected_linear_backtest(prepared["ctef"], returns),
    )


@pytest.mark.parametrize("model", ["forest", "svr"])
def test_non_linear_backtests_are_consistent_with_predictions(
    scored, prepared, returns, model
):
    actual = scored[model]
    features = brute_force.select_top_features(prepared["ret_score"])
    splits = brute_force.walk_forward(prepared["ret_score"])
    final_splits = {month: (train, test) for _, month, train, test in splits}
    ols_baseline = pd.concat(
        [
            brute_force.predicted(train, test, features)
            for train, test in final_splits.values()
        ]
    )
    assert_same_rows(
        actual[[*KEY_COLUMNS, "asset_id", "label"]],
        ols_baseline[[*KEY_COLUMNS, "asset_id", "label"]],
    )
    assert (
        actual.prediction.corr(actual.label)
        > ols_baseline.prediction.corr(ols_baseline.label) - 0.1
    )
    assert actual.held.equals(
        actual.groupby("month_end").prediction.transform(brute_force.percentiles) > 70
    )
    monthly = brute_force.backtest(actual[actual.held], returns)[
        ["month_end", "ret", "growth"]
    ]
    assert_same_rows(
        actual[[*KEY_COLUMNS, "ret", "growth"]],
        actual[KEY_COLUMNS].merge(monthly, how="left"),
    )


def test_interrupted_study_resumes_and_matches_individual_backtests(
    spark, awkward_dir, tiny_dir, prepared, returns, scored, tmp_path, monkeypatch
):
    inject_write_failure(monkeypatch, "forest/holdings")
    with pytest.raises(Stopped):
        study.run_study(spark, awkward_dir, tmp_path)
    marker_mtimes = {
        marker: marker.stat().st_mtime_ns for marker in tmp_path.rglob("_SUCCESS")
    }

    summary = study.run_study(spark, awkward_dir, tmp_path)

    expected = []
    for strategy in study.STRATEGIES:
        panel, scores = prepared[strategy.target], scored.get(strategy.name)
        picks = (
            brute_force.select_picks(panel).query("is_final")
            if scores is None
            else scores[scores.held]
        )
        monthly = brute_force.backtest(picks, returns)
        test_months = sorted(
            {month for _, month, _, _ in brute_force.walk_forward(panel)}
        )
        metrics = monthly.growth.dropna().iloc[-1], monthly.ic[0], monthly.p_value[0]
        expected.append(
            (
                strategy.name,
                strategy.target,
                len(test_months),
                test_months[0],
                test_months[-1],
                *metrics,
            )
        )
    assert_same_rows(summary, pd.DataFrame(expected, columns=summary.columns))

    assert {
        marker: marker.stat().st_mtime_ns for marker in marker_mtimes
    } == marker_mtimes
    tables = [
        str(marker.parents[1].relative_to(tmp_path))
        for marker in tmp_path.rglob("v0*/_SUCCESS")
    ]
    assert len(tables) == len(set(tables)) and not any(tmp_path.rglob("*-replaced"))
    assert {
        "benchmark_report",
        "holdout/report",
        "rejected_factor_lines",
        "rejected_return_cells",
    } <= set(tables)
    assert_same_rows(
        stored(spark, tmp_path, "factor_file_audit"),
        sql(ingest_sql.FACTOR_FILE_AUDIT, awkward_dir),
    )
    for model, panel in scored.items():
        picks = panel[panel.held].groupby(["month_end", "asset_id"], as_index=False)
        holdings = picks.agg(
            cell_value=("label", lambda labels: labels.unique().mean())
        )
        labels = read_matrices(tmp_path / model / "prediction_matrices", "strategy")[
            ["asset_id", "cell_value"]
        ]
        assert_same_rows(labels, holdings[list(labels)])
        holdings["month_label"] = [f"{month:%Y-%m}" for month in holdings.month_end]
        holdings["cell_value"] = 1 / holdings.groupby("month_end").asset_id.transform(
            "size"
        )
        weights = read_matrices(tmp_path / model / "weight_matrices", "strategy").drop(
            columns=["strategy", "col_no"]
        )
        assert_same_rows(weights, holdings[list(weights)])
    with pytest.raises(ValueError, match="other settings"):
        study.run_study(spark, awkward_dir, tmp_path, StudySettings(cutoff=80))
    with pytest.raises(
        ValueError, match="other bench_rows, factor_lines, return_lines"
    ):
        study.run_study(spark, tiny_dir, tmp_path)


def test_point_in_time_backtest_has_no_lookahead_bias(spark, awkward_dir, tmp_path):
    panel = sql(panels_sql.CLEAN_PANEL, awkward_dir)

    def shift_back_one_month(df):
        return df.assign(
            month_end=[brute_force.add_months(month, -1) for month in df.month_end]
        )

    labels = shift_back_one_month(panel[KEY_COLUMNS].assign(label=panel.ret_score))
    df = panel.drop(columns="ret_score").merge(labels, how="left")
    features = brute_force.get_feature_names(df)
    df = brute_force.scaled(
        brute_force.impute_missing(df, features, within_month=True).dropna(
            subset=features
        ),
        features,
    )
    picks = []
    for month in made_up.MONTHS[12:]:
        train, test = brute_force.split(df, brute_force.add_months(month, -12), month)
        train = train.dropna(subset="label")
        test = brute_force.predicted(
            train, test, brute_force.select_top_features(train)
        )
        picks.append(test[brute_force.percentiles(test.prediction) > 70])
    holdings = pd.concat(picks)[["month_end", "asset_id"]].drop_duplicates()
    returns = sql(panels_sql.MONTHLY_ASSET_RETURNS, awkward_dir).dropna()
    holding_returns = holdings.merge(shift_back_one_month(returns), how="left")
    monthly = holding_returns.groupby("month_end").agg(
        n_held=("asset_id", "nunique"), ret=("ret", "mean")
    )
    monthly = monthly.reset_index()

    actual = point_in_time.point_in_time_backtest(spark, awkward_dir)
    assert_same_rows(actual, monthly.assign(growth=brute_force.growth(monthly.ret)))

    tables = made_up.generate_edge_case_tables()
    cutoff_date = date(2004, 6, 30)
    tables["factor_panel"] = [
        (
            (
                *row[:4],
                *[
                    x and math.fmod(7 * x, 31) if x and math.isfinite(x) else x
                    for x in row[4:]
                ],
            )
            if row[3] and row[3] > cutoff_date
            else row
        )
        for row in tables["factor_panel"]
    ]
    perturbed_dir = made_up.write_tables(tmp_path / "in", tables)
    point_in_time.point_in_time_backtest(spark, perturbed_dir, tmp_path / "out")
    perturbed = stored(spark, tmp_path / "out", "holdings")[list(holdings)]
    assert_same_rows(
        perturbed[perturbed.month_end <= cutoff_date],
        holdings[holdings.month_end <= cutoff_date],
    )
    assert len(perturbed.merge(holdings)) < len(holdings)
