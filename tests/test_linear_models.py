"""Test linear fits, diagnostics and incremental refresh against NumPy fits on the full training data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from factorloom.operators import features, folds, inference, linear
from factorloom.plans import models, models_sql, upkeep
from factorloom.sources.inputs import read_input
from factorloom.sources.tables import OutputFolder
from tests import brute_force
from tests.brute_force import KEY_COLUMNS
from tests.support import assert_same_rows, to_pandas, sql, stored

JANUARY = date(2004, 1, 31)
FEBRUARY = date(2004, 2, 29)


@pytest.fixture(scope="module")
def rows(awkward_dir):
    return sql(models_sql.NORMALIZED_FEATURES, awkward_dir)


def expected_fold_coefficients(rows):
    feature_cols = brute_force.select_top_features(rows)
    terms = [
        (start, feature, test_month, coef)
        for start, test_month, train, _ in brute_force.walk_forward(rows)
        for feature, coef in zip(
            feature_cols, brute_force.fit_least_squares(train, feature_cols)
        )
    ]
    return pd.DataFrame(terms, columns=["train_start", "feature", "test_month", "coef"])


@pytest.fixture(scope="module")
def summaries(rows):
    feature_cols = brute_force.select_top_features(rows)
    training_sets = {
        start: train for start, _, train, _ in brute_force.walk_forward(rows)
    }
    fits = {
        start: brute_force.regression_summary(train, feature_cols)
        for start, train in training_sets.items()
    }
    return {start: fit for start, fit in fits.items() if fit}


def test_coefficients_are_stored_and_returned(spark, sample_dir, tmp_path):
    expected = expected_fold_coefficients(
        sql(models_sql.NORMALIZED_FEATURES, sample_dir)
    )
    assert_same_rows(
        models.ols_fold_coefficients(spark, sample_dir, tmp_path), expected
    )
    assert (
        len(stored(spark, tmp_path, "linear_models")) == expected.train_start.nunique()
    )


def test_predictions_and_error_metrics(spark, awkward_dir, rows):
    feature_cols = brute_force.select_top_features(rows)
    scored_folds = {
        (start, month): brute_force.predicted(train, test, feature_cols).assign(
            train_start=start
        )
        for start, month, train, test in brute_force.walk_forward(rows)
    }
    predictions = pd.concat(scored_folds.values())[
        ["train_start", *KEY_COLUMNS, "label", "prediction"]
    ]
    metrics = [
        {
            "train_start": start,
            "test_month": month,
            "n": len(fold),
            **brute_force.errors(fold),
        }
        for (start, month), fold in scored_folds.items()
    ]
    assert_same_rows(models.ols_fold_predictions(spark, awkward_dir), predictions)
    assert_same_rows(models.ols_fold_metrics(spark, awkward_dir), pd.DataFrame(metrics))


def test_rolling_coefficients(spark, tiny_dir):
    terms = expected_fold_coefficients(sql(models_sql.NORMALIZED_FEATURES, tiny_dir))
    final_coefs = terms.drop_duplicates(["test_month", "feature"], keep="last")[
        ["test_month", "feature", "coef"]
    ]
    window = final_coefs.groupby("feature").coef.rolling(12, min_periods=1)
    expected = final_coefs.assign(
        n_models=window.count().droplevel(0), rolling_mean=window.mean().droplevel(0)
    )
    assert_same_rows(models.rolling_coefficients(spark, tiny_dir), expected)


def test_training_length_sweep(spark, awkward_dir, rows):
    feature_cols = brute_force.select_top_features(rows)
    expected = []
    for month in set(
        rows.month_end[
            rows.month_end >= brute_force.add_months(rows.month_end.min(), 24)
        ]
    ):
        for train_months in (3, 6, 12, 24):
            train, test = brute_force.split(
                rows, brute_force.add_months(month, -train_months), month
            )
            counts = {
                "train_months": train_months,
                "test_month": month,
                "n_train": len(train),
                "n_test": len(test),
            }
            expected.append(
                counts
                | brute_force.errors(brute_force.predicted(train, test, feature_cols))
            )
    assert_same_rows(
        models.training_length_sweep(spark, awkward_dir), pd.DataFrame(expected)
    )


def test_term_inference_and_coefficient_table(spark, awkward_dir, summaries):
    terms_by_fold = {start: terms for start, (terms, _, _) in summaries.items()}
    terms = pd.concat(terms_by_fold, names=["train_start"]).reset_index(0)
    assert_same_rows(models.ols_term_inference(spark, awkward_dir), terms, 1e-6)
    coef_table = terms.assign(varname=terms.term, ci_err=terms.ci_high - terms.coef)
    coef_table["pvalue"] = terms.p_value.round(4)
    expected = coef_table[coef_table.term != "const"][
        ["train_start", "varname", "coef", "ci_err", "pvalue"]
    ]
    assert_same_rows(models.coefficient_table(spark, awkward_dir), expected, 1e-6)


def test_fit_statistics(spark, awkward_dir, summaries):
    expected = pd.DataFrame(
        [{"train_start": start, **fit[1]} for start, fit in summaries.items()]
    )
    assert_same_rows(models.ols_fit_statistics(spark, awkward_dir), expected, 1e-6)


@pytest.mark.parametrize("sliced", [False, True])
def test_residual_diagnostics(spark, awkward_dir, summaries, request, sliced):
    if sliced:
        request.getfixturevalue("small_blocks")
    expected = pd.DataFrame(
        [{"train_start": start, **fit[2]} for start, fit in summaries.items()]
    )
    actual = to_pandas(models.ols_residual_diagnostics(spark, awkward_dir))
    assert_same_rows(actual.drop(columns=["omnibus", "omnibus_p_value"]), expected)
    np.testing.assert_allclose(
        actual.omnibus_p_value, np.exp(-actual.omnibus / 2), atol=1e-12, equal_nan=False
    )


def make_single_fold(spark, labels, **columns):
    """Build a holdout fold with January training rows and one February test row."""
    pdf = pd.DataFrame({**columns, "label": labels}, dtype=float)
    pdf = pd.concat([pdf.assign(month_end=JANUARY), pdf[:1].assign(month_end=FEBRUARY)])
    df = spark.createDataFrame(
        pdf.assign(security_id=[f"S{n:03}" for n in range(len(pdf))])
    )
    return df, folds.build_holdout_folds(df, [JANUARY], 1), list(columns)


def test_regression_matches_worked_example(spark):
    df, fold, feature_cols = make_single_fold(spark, [3, 5, 6, 10], x=[1, 2, 3, 4])
    scores = features.compute_feature_scores(
        df.where(df.month_end == JANUARY), feature_cols
    )
    assert scores.first().f_score == pytest.approx(26.888889)
    assert features.compute_feature_scores(df.limit(0), feature_cols).collect() == [
        ("x", None, None, 1, True)
    ]
    assert linear.fit_linear(df, fold, feature_cols).first().coefs == pytest.approx(
        [2.366667]
    )
    fit = inference.fit_with_intercept(df, fold, feature_cols)
    slope = inference.compute_term_inference(fit).where("term = 'x'").first()
    actual = slope.coef, slope.std_err, slope.p_value, slope.coef - slope.ci_low
    assert actual == pytest.approx((2.2, 0.424264, 0.035236, 1.825461), abs=1e-6)
    diagnostics = inference.compute_residual_diagnostics(df, fit, feature_cols).first()
    assert (
        diagnostics.durbin_watson == pytest.approx(4.72 / 1.8)
        and diagnostics.omnibus is None
    )


def test_collinear_features_yield_minimum_norm_solution_and_no_inference(spark):
    a = np.arange(1, 6)
    df, fold, feature_cols = make_single_fold(spark, 5 * a, a=a, b=2 * a, zero=0 * a)
    assert linear.fit_linear(df, fold, feature_cols).first().coefs == pytest.approx(
        [1, 2, 0]
    )
    assert inference.fit_with_intercept(df, fold, feature_cols).isEmpty()
    ranked = (
        features.compute_feature_scores(df, feature_cols)
        .orderBy("feature_rank")
        .collect()
    )
    assert [(row.feature, row.f_score) for row in ranked] == [
        ("b", np.inf),
        ("a", np.inf),
        ("zero", None),
    ]


def test_fit_is_numerically_stable_for_nearly_collinear_features(spark):
    a, noise = np.random.default_rng(0).random((2, 50))
    b = a + 1e-8 * noise
    model = linear.fit_linear(*make_single_fold(spark, 3 * a - 2 * b, a=a, b=b)).first()
    assert model.coefs == pytest.approx([3, -2])


def test_perfect_fit_yields_null_test_statistics(spark):
    df, fold, feature_cols = make_single_fold(
        spark, 0.3 * np.arange(10) + 0.7, x=np.arange(10)
    )
    fit = inference.fit_with_intercept(df, fold, feature_cols)
    assert (
        to_pandas(inference.compute_term_inference(fit))[["t_stat", "p_value"]]
        .isna()
        .all(axis=None)
    )
    statistics = inference.compute_fit_statistics(fit).first()
    assert (statistics.r2, statistics.f_stat, statistics.aic) == (1, None, None)
    assert inference.compute_residual_diagnostics(df, fit, feature_cols).first()[
        2:
    ] == (10, *[None] * 7)


def test_omnibus_statistic_on_published_sample(spark):
    # The weights of eleven men from Shapiro and Wilk (1965). Residuals are deviations from the sample mean.
    df, fold, feature_cols = make_single_fold(
        spark, [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    )
    diagnostics = inference.compute_residual_diagnostics(
        df, inference.fit_with_intercept(df, fold, feature_cols), feature_cols
    )
    assert diagnostics.first().omnibus == pytest.approx(13.0342631)


def test_short_folds_can_be_excluded(spark, awkward_dir):
    df = models.ModelInputs.read(spark, awkward_dir).rows
    calendar = to_pandas(folds.build_walk_forward_folds(df, keep_short=False))
    assert len(calendar) == 6 and calendar.is_final.all()


def test_refresh_refits_only_folds_whose_training_rows_changed(
    spark, sample_dir, tmp_path
):
    initial_feed_sql = (
        "(SELECT * FROM factor_panel WHERE loaded_on < DATE '2018-01-01')"
    )
    old_rows = sql(
        models_sql.NORMALIZED_FEATURES.replace("factor_panel", initial_feed_sql),
        sample_dir,
    )
    new_rows = sql(models_sql.NORMALIZED_FEATURES, sample_dir)

    def build_training_sets(rows):
        columns = [*KEY_COLUMNS, "label", *brute_force.select_top_features(rows)]
        splits = brute_force.walk_forward(rows[columns])
        return {
            start: train.set_index(KEY_COLUMNS).sort_index()
            for start, _, train, _ in splits
        }

    old_train = build_training_sets(old_rows)
    actions = {
        start: (
            "added"
            if start not in old_train
            else "kept" if train.equals(old_train[start]) else "refitted"
        )
        for start, train in build_training_sets(new_rows).items()
    }
    expected = expected_fold_coefficients(new_rows)
    assert set(actions.values()) == {"added", "kept", "refitted"}

    refreshed = upkeep.refresh_fold_models(spark, sample_dir, tmp_path)

    assert_same_rows(
        refreshed, expected.assign(action=expected.train_start.map(actions))
    )
    files = sorted(tmp_path.rglob("*"))
    assert_same_rows(
        upkeep.refresh_fold_models(spark, sample_dir, tmp_path),
        expected.assign(action="kept"),
    )
    assert sorted(tmp_path.rglob("*")) == files


def test_refresh_removes_folds_that_no_longer_exist(spark, awkward_dir, tmp_path):
    feed = read_input(spark, awkward_dir, "factor_panel")
    truncated_feed = feed.where("obs_date < date '2005-01-01'")
    table = OutputFolder.at(spark, tmp_path).table("models", key=["train_start"])
    upkeep.refresh_models(feed, table)
    upkeep.refresh_models(truncated_feed, table)
    refitted = models.ModelInputs(truncated_feed).linear_models
    assert_same_rows(
        linear.explode_coefficients(table.read().drop("fingerprint")),
        linear.explode_coefficients(refitted),
    )
