"""Compare hard negative mining with segment-bound pruning against brute-force scoring of every pair."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from factorloom.llm import segment_bounds
from factorloom.llm.hard_negatives import Mining, Tiling, mine_hard_negatives
from factorloom.llm.segment_bounds import (
    LEVELS,
    SegmentedVectors,
    top_k_per_band,
    bounds,
)
from factorloom.session import BLOCK_ROWS_CONF
from tests.llm import brute_force
from tests.llm.made_up import with_conflicting_columns
from tests.support import settings


def collect_triplets(spark, rows, anchor_stride, label_type="int"):
    vectors = (
        spark.createDataFrame(
            rows, f"vec_id long, label {label_type}, embedding array<double>"
        )
        .coalesce(2)
        .cache()
    )
    triplets = mine_hard_negatives(
        with_conflicting_columns(vectors), col("vec_id") % anchor_stride == 0
    )
    return sorted(map(tuple, triplets.collect()))


def make_autocorrelated_vectors(scale: float) -> np.ndarray:
    """Generate vectors with correlated adjacent components, for which segment summaries are most informative."""
    return np.floor(
        scale * np.random.default_rng(0).normal(size=(3000, 64)).cumsum(axis=1)
    )


@pytest.mark.parametrize("size", [0.3, 30, 1e7])
def test_bounds_hold_and_tighten_with_each_level(size):
    vectors = make_autocorrelated_vectors(size)[:300]
    scores = vectors.astype(int) @ vectors.astype(int).T
    summaries = SegmentedVectors.of(vectors)
    widths = []
    for level in range(len(LEVELS)):
        lower, upper = bounds(summaries, summaries, level)
        assert (lower <= scores).all() and (scores <= upper).all()
        widths.append((upper - lower).mean())
    assert widths[0] > 2 * widths[1] > 3 * widths[2] > 4 * widths[3] > 5 * widths[4]


def test_prunes_most_pairs_even_with_uncorrelated_components(monkeypatch):
    items = SegmentedVectors.of(
        np.floor(np.random.default_rng(3).normal(0, 32, (20_000, 64)))
    )
    exact_pair_counts = []
    original_products = segment_bounds._products

    def products_spy(left, right, pairs):
        exact_pair_counts.append(pairs.shape[1] if left.dtype == np.int64 else 0)
        return original_products(left, right, pairs)

    monkeypatch.setattr(segment_bounds, "_products", products_spy)
    top_k_per_band(
        items.take([0, 1]),
        items,
        np.ones((2, 20_000), bool),
        *np.full((2, 2, 1), [[[7000]], [[21000]]]),
        10,
    )
    assert 20 <= sum(exact_pair_counts) < 0.03 * 2 * 20_000


@pytest.mark.parametrize("size", [0.3, 1e7], ids=["many ties", "beyond doubles"])
def test_pruning_preserves_exact_top_k(size):
    vectors = make_autocorrelated_vectors(size)
    eligible = np.random.default_rng(1).random((20, 3000)) < 0.9
    scores = vectors[:20].astype(int) @ vectors.astype(int).T
    items = SegmentedVectors.of(vectors)
    low = np.sort(scores)[:, [0, -40, -1]]
    high = np.sort(scores)[:, [-1, -9, -2]]
    actual = np.column_stack(
        top_k_per_band(items.take(np.arange(20)), items, eligible, low, high, 4)
    ).tolist()
    expected = []
    for query, band in np.ndindex(low.shape):
        in_band = (low[query, band] <= scores[query]) & (
            scores[query] <= high[query, band]
        )
        candidates = np.flatnonzero(eligible[query] & in_band)
        top_k = candidates[np.argsort(-scores[query, candidates], kind="stable")[:4]]
        expected += [[query, band, item, scores[query, item]] for item in top_k]
    assert actual == expected


@pytest.mark.parametrize("block_rows", [100_000, 50])
def test_triplets_match_brute_force_with_skewed_labels_and_vectors(spark, block_rows):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.2, (400, 20))
    labels = rng.integers(-3, 8, 400).clip(0)
    vectors[rng.random(400) < 1 / 3] = vectors[0]
    rows = list(
        zip(
            rng.permutation(np.arange(-50, 350)).tolist(),
            labels.tolist(),
            vectors.tolist(),
        )
    )
    expected = brute_force.mine_triplets(rows, lambda vec_id: vec_id % 5 == 0)
    with settings(spark, {BLOCK_ROWS_CONF: block_rows}):
        assert len(expected) > 3000 and collect_triplets(spark, rows, 5) == expected


def test_tiling_covers_each_same_label_pair_once_with_bounded_replication(spark):
    columns = (
        "id as vec_id",
        "if(id % 3 = 0, -1, id % 41) as label",
        "array(1.0) as embedding",
    )
    vectors = spark.range(3000).selectExpr(*columns, "id % 5 = 0 as is_anchor")
    anchors = vectors.where("is_anchor").selectExpr("vec_id as anchor_id", "label")
    with settings(spark, {BLOCK_ROWS_CONF: 50}):
        tiling = Tiling.of(vectors, 256)
    queries, candidates = (
        side.toPandas() for side in tiling.tiled(anchors, same_label=True)
    )
    pairs = queries.merge(candidates, on=["tile", "label"])
    assert (
        len(pairs) == anchors.join(vectors, "label").count()
        and not pairs.duplicated(["anchor_id", "vec_id"]).any()
    )
    assert (
        len(candidates) < 3 * 3000
        and tiling.tiled(anchors, same_label=False)[1].count() == 12 * 3000
    )
    assert (
        max(side.tile.value_counts().max() for side in (queries, candidates)) < 2 * 50
    )


def test_mining_handles_band_boundaries_and_edge_case_rows(spark):
    rows = [(0, "a", [1 / 256])] * 2 + [
        (1, "a", [100 / 256, 9.0]),
        (2, "a", [-1.0]),
        (3, "a", []),
    ]
    rows += [
        (10 + n, "b", [score / 256])
        for n, score in enumerate([29, 30, 90, 91, 0, -100])
    ]
    rows += [(12, "b", [90 / 256]), (100, "lone", [1.0])]
    invalid_vectors = [None, [0.2, None], [0.2, float("nan")], [0.2, float("inf")]]
    rows += [
        (None, "b", [0.2]),
        (200, None, [0.2]),
        *((300, "b", vector) for vector in invalid_vectors),
    ]
    expected = [
        (0, 1, 1, 12, 100, 90),
        (0, 1, 2, 12, 100, 90),
        (0, 1, 3, 11, 100, 30),
        (0, 3, 1, 14, 0, 0),
    ]
    assert brute_force.mine_triplets(rows, lambda vec_id: vec_id % 100 == 0) == expected
    assert (
        collect_triplets(spark, [*rows, (400, "b", [0.2, 1e300])], 100, "string")
        == expected
    )


def test_mining_handles_empty_input_and_rejects_inverted_band(spark):
    assert collect_triplets(spark, [], 1) == []
    with pytest.raises(ValueError, match="band"):
        Mining(low_percent=95)
