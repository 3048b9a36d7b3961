"""Tests for the random forest and SVR models, using exhaustive search, an exact solver and holdout accuracy."""

import re
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, lit, xxhash64

from factorloom.functions import trees
from factorloom.functions.kernels import Kernel
from factorloom.functions.trees import LEAF, OPEN, Subtrees, UpperTrees
from factorloom.functions.values import deterministic_uniform
from factorloom.operators import folds, forest, split_search, svr
from factorloom.operators.training_blocks import TrainingBlocks
from factorloom.plans import models, models_sql
from factorloom.session import BLOCK_ROWS_CONF, materialize
from factorloom.sources.tables import OutputFolder
from tests import brute_force
from tests.brute_force import KEY_COLUMNS
from tests.support import (
    assert_same_rows,
    to_pandas,
    settings,
    sql,
    stored,
    measure_peak_memory,
)

MONTHS = [date(2003, 12, 31), date(2004, 1, 31), date(2004, 2, 29)]
FEATURES = ["a", "b", "c"]


def squared_error(labels, weights):
    return weights @ (labels - np.average(labels, weights=weights)) ** 2


@pytest.mark.parametrize("seed", range(8))
def test_splits_are_optimal_and_leaves_have_no_remaining_gain(seed):
    rng = np.random.default_rng(seed)
    bins = rng.integers(0, 3 + 5 * seed**2, (3, 60))
    labels = rng.integers(0, 9, 60) * 10**7
    sample_counts = trees.bootstrap_counts(
        rng.integers(0, 2**63, 60), trees.roots(3)[:, None]
    )
    tree, row = np.nonzero(sample_counts)
    subtrees = Subtrees.grow(
        trees.roots(3)[tree], bins[:, row], sample_counts[tree, row], labels[row], 30
    )
    left_child = 3 + 2 * (np.cumsum(subtrees.feature != LEAF) - 1)

    def check_subtree(node, weights):
        x = bins[:, weights > 0]
        y = labels[weights > 0] / 10**7
        w = weights[weights > 0]

        def split_error(left_mask):
            return squared_error(y[left_mask], w[left_mask]) + squared_error(
                y[~left_mask], w[~left_mask]
            )

        candidate_errors = [
            split_error(column <= value)
            for column in x
            for value in np.unique(column)[:-1]
        ]
        if subtrees.feature[node] == LEAF:
            assert candidate_errors == pytest.approx(
                [squared_error(y, w)] * len(candidate_errors), abs=1e-9
            )
            assert subtrees.value[node] == pytest.approx(
                10**7 * np.average(y, weights=w), abs=0.5
            )
            return
        left_mask = bins[subtrees.feature[node]] <= subtrees.value[node]
        assert split_error(left_mask[weights > 0]) == pytest.approx(
            min(candidate_errors), abs=1e-9
        )
        check_subtree(left_child[node], weights * left_mask)
        check_subtree(left_child[node] + 1, weights * ~left_mask)

    for root, weights in enumerate(sample_counts):
        check_subtree(root, weights)


def test_respects_max_depth():
    values = np.arange(64)
    root = np.full(64, trees.roots(1)[0])
    tree = Subtrees.grow(root, values[None], np.ones(64, int), 2 * values, 2)
    assert sorted(set(tree.predict(root, values[None]))) == [15, 47, 79, 111]


def test_sortable_codes_preserve_order_and_thresholds_are_midpoints():
    codes = trees.to_sortable_codes(
        np.array([-1e300, -2.0, -1e-40, -0.0, 0.0, 1.0, 1 + 2.0**-23, 3.0, 1e300])
    )
    assert np.sign(np.diff(codes.astype(int))).tolist() == [1, 1, 1, 0, 1, 1, 1, 1]
    assert (
        trees.midpoint_code(codes[[1, 5, 5]], codes[[7, 7, 6]]).tolist()
        == trees.to_sortable_codes(np.array([0.5, 2, 1])).tolist()
    )


def test_bootstrap_samples_are_independent_across_trees():
    counts = trees.bootstrap_counts(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000),
        trees.roots(100)[:, None],
    )
    assert (counts.mean(), counts.var(), (counts == 0).mean()) == pytest.approx(
        (1, 1, np.exp(-1)), abs=0.01
    )
    assert np.abs(np.corrcoef(counts) - np.eye(100)).max() < 0.04


@pytest.fixture(scope="module")
def curved():
    """Return a non-linear dataset in which about a third of the rows share the same feature vector."""
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.random((1200, 3)), columns=FEATURES)
    pdf.loc[rng.random(1200) < 1 / 3, FEATURES] = 0.5
    pdf["label"] = 50 + 30 * np.cos(6 * pdf.a) + 10 * pdf.b + rng.normal(0, 5, 1200)
    return pdf.assign(
        security_id=[f"S{n // 3}" for n in range(1200)], month_end=MONTHS * 400
    )


def task(spark, pdf, n_partitions=3):
    df = materialize(spark.createDataFrame(pdf).repartition(n_partitions))
    return df, folds.build_holdout_folds(df, MONTHS[:1]), FEATURES


def test_forest_fits_nonlinear_signal_and_is_invariant_to_block_size(spark, curved):
    df, fold, features = task(spark, curved)
    scored = to_pandas(forest.forecast_forest(df, fold, features))
    assert len(scored) == 400 and brute_force.errors(scored)["r2"] > 0.92
    assert scored[scored.a == 0.5].prediction.nunique() == 1

    with settings(spark, {BLOCK_ROWS_CONF: 40}):
        fitted = forest.fit_forests(*task(spark, curved[::-1], 5))
        assert fitted.trunks.count() > 10 * forest.DEFAULT_FOREST_SETTINGS.n_trees
        assert_same_rows(
            forest.score_forests(folds.get_test_rows(df, fold), fitted),
            scored,
            tolerance=0,
        )


def test_two_feature_forest_overfits_noise_like_fully_grown_trees(spark):
    rng = np.random.default_rng(4)
    angle = rng.random(3000)
    pdf = pd.DataFrame(
        {"a": np.cos(angle), "b": np.sin(angle), "label": 100 * rng.random(3000)}
    )
    df, fold, _ = task(
        spark,
        pdf.assign(security_id=[f"S{n}" for n in pdf.index], month_end=MONTHS * 1000),
    )
    scored = to_pandas(
        forest.score_forests(
            folds.get_training_rows(df, fold), forest.fit_forests(df, fold, ["a", "b"])
        )
    )
    assert ((scored.prediction - scored.label) ** 2).mean() < 0.3 * scored.label.var()
    assert scored.prediction.nunique() > 0.99 * len(scored)


def test_out_of_bag_predictions_use_only_trees_that_did_not_sample_the_row(
    spark, curved
):
    df, fold, features = task(spark, curved)
    train = folds.get_training_rows(df, fold)
    pdf = to_pandas(train.withColumn("ticket", xxhash64(lit(7), *KEY_COLUMNS)))
    codes = trees.to_sortable_codes(pdf[features].to_numpy().T)
    label_min = pdf.label.min()
    label_range = np.ptp(pdf.label)
    labels = np.rint((pdf.label - label_min) / label_range * trees.MAX_LABEL).to_numpy(
        int
    )
    tree_predictions = []
    for root in trees.roots(5):
        weights = trees.bootstrap_counts(pdf.ticket.to_numpy(), root)
        node_ids = np.full(len(pdf), root)
        in_bag = weights > 0
        tree = Subtrees.grow(
            node_ids[in_bag], codes[:, in_bag], weights[in_bag], labels[in_bag], 30
        )
        tree_predictions.append(np.where(in_bag, np.nan, tree.predict(node_ids, codes)))
    expected = (
        pdf[KEY_COLUMNS]
        .assign(
            prediction=label_min
            + label_range * pd.DataFrame(tree_predictions).mean() / trees.MAX_LABEL
        )
        .dropna()
    )
    assert 0.8 * len(pdf) < len(expected) < len(pdf)

    fitted = forest.fit_forests(
        df, fold, features, forest.ForestSettings(n_trees=5, seed=7)
    )
    assert_same_rows(
        forest.score_forests(train, fitted, out_of_bag=True).select(*expected), expected
    )


def test_out_of_bag_errors_reveal_overfitting(spark, sample_dir, tmp_path):
    scored = to_pandas(models.forest_out_of_bag(spark, sample_dir, tmp_path))
    train = (
        sql(models_sql.HOLDOUT_SPLIT, sample_dir)
        .query("role == 'train'")
        .drop(columns="role")
    )
    assert_same_rows(scored.drop(columns="prediction"), train)
    mse = stored(spark, tmp_path, "forest_errors").pivot(
        index="train_start", columns="role", values="mse"
    )
    squared_errors = (scored.prediction - scored.label) ** 2
    assert mse.out_of_bag.tolist() == pytest.approx(
        squared_errors.groupby(scored.train_start).mean().tolist()
    )
    assert (mse.out_of_bag > 4 * mse.train).all() and (
        mse.out_of_bag / mse.test
    ).between(0.5, 2).all()


@pytest.fixture(scope="module")
def unruly(spark):
    """Return rows and training blocks with heavy-tailed, tied, collinear and constant features and very noisy labels."""
    rng = np.random.default_rng(5)
    heavy_tailed = rng.standard_cauchy(6000)
    tied = rng.integers(-3, 300, 6000) * (rng.random(6000) < 0.6)
    points = np.column_stack(
        [
            heavy_tailed,
            tied,
            2 * heavy_tailed,
            np.ones(6000),
            np.exp(rng.normal(0, 20, 6000)),
        ]
    )
    pdf = pd.DataFrame(
        {"month_end": MONTHS[:2] * 3000, "ticket": rng.integers(-(2**63), 2**63, 6000)}
    )
    pdf = pdf.assign(
        point=points.tolist(), label=rng.standard_t(3, 6000) + 0.1 * (tied > 77)
    )
    fold = spark.createDataFrame([MONTHS[::2]], folds.FOLD_SCHEMA)
    return pdf, TrainingBlocks.store(spark.createDataFrame(pdf), fold, 8)


def make_open_roots(n_trees):
    return {
        0: UpperTrees(
            trees.roots(n_trees), np.full(n_trees, OPEN), np.zeros(n_trees, int)
        )
    }


def test_histogram_refinement_matches_sort_based_split(unruly, monkeypatch):
    monkeypatch.setattr(split_search, "CELLS_PER_PASS", 0)
    monkeypatch.setattr(split_search, "RANGES_AT_ONCE", 600)
    pdf, blocks = unruly
    codes = trees.to_sortable_codes(np.array(pdf.point.tolist()).T)
    labels = np.rint(
        (pdf.label - pdf.label.min()) / np.ptp(pdf.label) * trees.MAX_LABEL
    ).to_numpy(int)
    cells = split_search.find_best_split_cells(blocks, make_open_roots(30))
    assert len(cells) == 30 and cells.feature.nunique() > 2
    for cell, threshold in zip(
        cells.itertuples(),
        trees.midpoint_code(cells.high.to_numpy(), cells.following.to_numpy()),
    ):
        weights = trees.bootstrap_counts(pdf.ticket.to_numpy(), np.int64(cell.node))
        in_bag = np.flatnonzero(weights)
        stump = Subtrees.grow(
            np.full(len(in_bag), cell.node),
            codes[:, in_bag],
            weights[in_bag],
            labels[in_bag],
            1,
        )
        assert (cell.feature, threshold) == (stump.feature[0], stump.value[0])


def test_split_search_scans_materialized_blocks_and_shuffles_only_histograms(
    unruly, capsys
):
    pdf, blocks = unruly
    assert blocks.stored.selectExpr("sum(length(ticket)) / 8").first()[0] == len(pdf)
    upper_trees = make_open_roots(2)
    split_search.find_candidate_cells(
        blocks, upper_trees, split_search.build_initial_ranges(upper_trees, 5)
    ).explain("formatted")
    plan = capsys.readouterr().out
    (shuffle_input,) = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert re.findall(r"(\w+)#", shuffle_input) == ["task", "histogram"]
    assert "Scan ExistingRDD" in plan


def test_predictions_are_invariant_to_batch_size_and_bin_count(
    spark, curved, monkeypatch
):
    df, _, features = task(spark, curved)
    holdout_folds = folds.build_holdout_folds(df, MONTHS[:2])
    unbatched = to_pandas(
        forest.forecast_forest(
            df, holdout_folds, features, forest.ForestSettings(n_trees=6)
        )
    )
    monkeypatch.setattr(forest, "OPEN_AT_ONCE", 8)
    batched = forest.forecast_forest(
        df, holdout_folds, features, forest.ForestSettings(n_trees=6, n_bins=2)
    )
    assert_same_rows(batched, unbatched, tolerance=0)


def test_trees_that_fit_in_one_task_skip_histogram_splits(spark, curved):
    upper_nodes = to_pandas(forest.fit_forests(*task(spark, curved)).trunks)
    assert (
        sorted(upper_nodes.node) == trees.roots(100).tolist()
        and (upper_nodes.feature == trees.BELOW).all()
    )


def test_finds_best_split_with_few_exact_gain_evaluations(monkeypatch):
    rng = np.random.default_rng(6)
    exact_gains = trees.gains
    eval_counts = []
    codes = rng.integers(0, 3000, (5, 20_000))
    weights = rng.integers(1, 5, 20_000)
    labels = rng.integers(0, trees.MAX_LABEL, 20_000)
    monkeypatch.setattr(
        trees,
        "gains",
        lambda *sums: eval_counts.append(sums[0].size) or exact_gains(*sums),
    )
    stump = Subtrees.grow(np.full(20_000, trees.roots(1)[0]), codes, weights, labels, 1)
    left_sums = [
        np.cumsum([np.bincount(column, values, 3000) for column in codes], 1)
        for values in (weights, weights * labels)
    ]
    gains = exact_gains(*left_sums, weights.sum(), weights @ labels)
    assert (
        gains[stump.feature[0], stump.value[0]] == gains.max()
        and sum(eval_counts) < codes.size / 100
    )


def test_local_training_of_multi_block_nodes_matches_histogram_splits(spark, curved):
    df, fold, features = task(spark, curved)
    config = forest.ForestSettings(n_trees=4, max_depth=4, n_bins=2)
    scored = []
    for block_rows, has_splits in ((200, False), (80, True)):
        with settings(spark, {BLOCK_ROWS_CONF: block_rows}):
            fitted = forest.fit_forests(df, fold, features, config)
        assert (fitted.trunks.count() > config.n_trees) == has_splits
        scored.append(
            to_pandas(forest.score_forests(folds.get_test_rows(df, fold), fitted))
        )
    assert_same_rows(*scored, tolerance=0)


def test_forecast_does_not_shuffle_subtrees_and_matches_persisted_forest(
    spark, curved, tmp_path, capsys
):
    df, fold, features = task(spark, curved)
    config = forest.ForestSettings(n_trees=8)
    scored = forest.forecast_forest(df, fold, features, config)
    scored.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert any("records#" in cols for cols in shuffle_inputs) and not any(
        "tops#" in cols for cols in shuffle_inputs
    )
    persisted = models.persist_forests(
        forest.fit_forests(df, fold, features, config), OutputFolder.at(spark, tmp_path)
    )
    assert_same_rows(
        scored,
        forest.score_forests(folds.get_test_rows(df, fold), persisted),
        tolerance=0,
    )


@pytest.mark.parametrize(
    "place, n_groves", [(1, 2), (2, 7)], ids=["whole trees", "nodes below the roots"]
)
def test_subtree_groups_are_balanced_and_fewer_when_trees_share_all_rows(
    place, n_groves
):
    nodes = pd.DataFrame(
        {
            "node": trees.roots(100) + place - 1,
            "fold": 0,
            "feature": trees.BELOW,
            "value": 0,
        }
    )
    sizes = forest._assign_subtree_groups(
        nodes.assign(weight=65_000), 0, 1_000_000, 1
    ).value.value_counts()
    assert len(sizes) == n_groves and sizes.max() - sizes.min() <= 1


def test_svr_raises_on_non_convergence(spark, curved):
    with pytest.raises(RuntimeError, match="did not converge"):
        svr.fit_svr(*task(spark, curved), svr.SvrSettings(max_passes=1))


@pytest.mark.parametrize(
    "block_rows, scale", [(100000, 1.0), (100000, 0.05), (20, 1.0)]
)
def test_svr_approximates_exact_solver(spark, curved, block_rows, scale):
    pdf = curved.assign(label=scale * curved.label)
    train, test = brute_force.split(pdf.sort_values(KEY_COLUMNS), MONTHS[0], MONTHS[2])
    with settings(spark, {BLOCK_ROWS_CONF: block_rows}):
        scored = to_pandas(svr.forecast_svr(*task(spark, pdf))).sort_values(KEY_COLUMNS)
    difference = scored.prediction - brute_force.predict_exact_svr(
        train, test, FEATURES
    )
    assert np.sqrt((difference**2).mean()) < 0.03 * train.label.std()
    assert scored[scored.a == 0.5].prediction.nunique() == 1


def test_svr_scoring_bounds_memory_and_gives_duplicate_points_equal_predictions():
    rng = np.random.default_rng(7)
    distinct_points = rng.random((3, 10))
    weights = rng.normal(size=9)
    points = np.resize(distinct_points, (2**16 + 1, 10))
    kernel = Kernel(0.7, rng.random((8, 10)))
    predictions, peak_bytes = measure_peak_memory(
        lambda: kernel.predict(points, weights)
    )
    assert (
        predictions == pytest.approx(kernel.design(points) @ weights)
        and len(set(predictions)) == 3
    )
    assert peak_bytes < points.nbytes / 2


def test_landmark_sampling_selects_lowest_random_keys_and_filters_before_sorting(
    spark, curved, capsys
):
    df, fold, features = task(spark, curved.drop_duplicates(FEATURES))
    points = df.withColumn("point", array(*features))
    config = svr.SvrSettings(n_landmarks=16)
    landmarks = svr._sample_landmarks(points, fold, config)
    expected = (
        folds.get_training_rows(points, fold)
        .orderBy(deterministic_uniform(config.seed, *KEY_COLUMNS))
        .take(16)
    )
    assert landmarks.first().landmarks == [row.point for row in expected]
    landmarks.explain("formatted")
    assert re.search(r"Join condition: .*ticket#\d+ \* ", capsys.readouterr().out)


def test_svr_is_deterministic_regardless_of_row_order(spark, curved):
    original = svr.forecast_svr(*task(spark, curved))
    reordered = svr.forecast_svr(*task(spark, curved[::-1], 5))
    assert_same_rows(original, reordered, tolerance=0)


@pytest.mark.parametrize("forecast", [forest.forecast_forest, svr.forecast_svr])
def test_models_fit_on_constant_data_predict_the_label(spark, curved, forecast):
    pdf = curved[:9].assign(a=0.3, b=0.3, c=0.3, label=0.1)
    assert to_pandas(forecast(*task(spark, pdf))).prediction.tolist() == [0.1] * 3


def test_holdout_fits_and_model_comparison_match_reference(spark, sample_dir, tmp_path):
    pdf = sql(models_sql.NORMALIZED_FEATURES, sample_dir)
    features = brute_force.select_top_features(pdf)
    splits = sql(models_sql.HOLDOUT_SPLIT, sample_dir)
    forest_scored = to_pandas(models.forest_holdout_fit(spark, sample_dir, tmp_path))
    svr_scored = to_pandas(models.svr_holdout_fit(spark, sample_dir, tmp_path))
    assert_same_rows(forest_scored[list(splits)], splits)
    assert_same_rows(svr_scored[list(splits)], splits)
    nodes = stored(spark, tmp_path, "forest_trunks")
    assert nodes[nodes.node & trees.NODE_POSITION_MASK == 1].groupby(
        "train_start"
    ).size().tolist() == [100, 100]
    assert len(stored(spark, tmp_path, "svr_models")) == 2

    comparison_rows = []
    predictions = forest_scored.rename(columns={"prediction": "forest"})
    predictions = predictions.merge(svr_scored.rename(columns={"prediction": "svr"}))
    for train_start, split in predictions.merge(pdf).groupby("train_start"):
        train = split[split.role == "train"]
        test = split[split.role == "test"]
        assert split.forest.between(train.label.min(), train.label.max()).all()
        assert ((train.forest - train.label) ** 2).mean() < train.label.var() / 4
        assert split.gamma.tolist() == pytest.approx(
            [1 / (10 * train[features].to_numpy().var())] * len(split)
        )
        difference = test.svr - brute_force.predict_exact_svr(train, test, features)
        assert np.sqrt((difference**2).mean()) < 0.03 * train.label.std()
        test = test.assign(ols=brute_force.predicted(train, test, features).prediction)
        for model in ("ols", "forest", "svr"):
            metadata = {
                "train_start": train_start,
                "model": model,
                "n_train": len(train),
                "n_test": len(test),
            }
            comparison_rows.append(
                metadata | brute_force.errors(test.assign(prediction=test[model]))
            )
    expected = pd.DataFrame(comparison_rows)
    expected["mse_rank"] = expected.groupby("train_start").mse.rank()
    assert_same_rows(models.model_comparison(spark, sample_dir), expected)
