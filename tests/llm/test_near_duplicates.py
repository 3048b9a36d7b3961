"""Test the shingle similarity join and embedding search against brute-force all-pairs comparison."""

import random

import numpy as np
import pandas as pd
import pytest

from factorloom.llm import jobs, links
from factorloom.llm.embedding_dedup import (
    CosineSimilarity,
    RandomProjectionForest,
    near_duplicate_vectors,
)
from factorloom.llm.jaccard_join import (
    WorkloadConfig,
    drop_near_duplicates,
    jaccard_join,
)
from factorloom.llm.links import find_verified_links
from factorloom.llm.seen_twice import find_shared_signatures
from factorloom.session import BROADCAST_BYTES_CONF
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_near_duplicate,
    make_long_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import settings

# Limits are low enough that a few dozen documents overload a cell and make a shingle count as frequent.
SMALL_WORKLOAD = WorkloadConfig(
    sampled=0.5,
    shard_signatures=5000,
    rare_holders=5,
    block_shingles=3000,
    least_shingles=100,
)


def links_by_id(rows) -> dict:
    return {row[0]: (row.n_links, row.component_id) for row in rows}


def assert_exact_join(result_df, ids, texts, width, threshold):
    shingle_sets = [brute_force.shingles(text, width) for text in texts]
    rows = result_df.collect()
    assert {row.doc_id: row.n_shingles for row in rows} == dict(
        zip(ids, map(len, shingle_sets))
    )
    assert links_by_id(rows) == brute_force.compute_degrees_and_components(
        ids, brute_force.jaccard_adjacency(shingle_sets, threshold)
    )


def test_shingle_report_matches_brute_force(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    assert_exact_join(
        jobs.shingle_join(spark, sample_dir), docs.doc_id.tolist(), docs.text, 3, "0.9"
    )


@pytest.mark.parametrize("width, threshold", [(3, "0.9"), (5, "0.8")])
def test_jaccard_join_is_exact_on_clusters_chains_and_shared_passages(
    spark, width, threshold
):
    rng = random.Random(8)
    cluster_text = generate_text(rng, 200)
    passage = generate_text(rng, 80)
    chain = [generate_text(rng, 150)]
    for _ in range(5):
        chain.append(make_near_duplicate(rng, chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *chain,
        "TWO\twords",
        "É a b",
        "é a b",
        *[cluster_text] * 30,
    ]
    texts += [
        make_near_duplicate(rng, cluster_text, rng.choice([1, 1, 1, 2, 3, 5]))
        for _ in range(120)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 40))}" for _ in range(80)]
    for n_words in range(1, 240, 2):
        text = generate_text(rng, n_words)
        n_added = int(max(n_words - width + 1, 1) * (1 / float(threshold) - 1) + 1e-9)
        texts += [
            text,
            f"{text} {generate_text(rng, n_added)}",
            f"{generate_text(rng, n_added + 1)} {text}",
        ]
    ids = rng.sample(range(-50, 5000), len(texts))
    docs = with_conflicting_columns(create_documents_df(spark, list(zip(ids, texts))))
    assert_exact_join(
        jaccard_join(docs, width, float(threshold), SMALL_WORKLOAD),
        ids,
        texts,
        width,
        threshold,
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the row count per tile for each search that runs."""
    sizes, original_per_group = [], links.per_group

    def per_group_spy(df, group_cols, *args):
        if "first" in group_cols:
            sizes.append(df.groupBy(group_cols).count().toArrow()["count"].to_numpy())
        return original_per_group(df, group_cols, *args)

    monkeypatch.setattr(links, "per_group", per_group_spy)
    return sizes


def test_documents_sharing_only_a_template_are_not_compared(spark, tile_sizes):
    rng = random.Random(16)
    template = generate_text(rng, 300)
    bodies = [generate_text(rng, rng.choice([24, 60])) for _ in range(300)]
    texts = [
        f"{template} {body}"
        for body in bodies + [make_near_duplicate(rng, body, 2) for body in bodies[:10]]
    ]
    result_df = jaccard_join(
        create_documents_df(spark, list(enumerate(texts))), 3, 0.9, SMALL_WORKLOAD
    )
    assert_exact_join(result_df, list(range(len(texts))), texts, 3, "0.9")
    assert 20 <= tile_sizes[0].sum() < len(texts)


def test_signature_filter_keeps_all_shared_signatures_and_salts_hot_key(spark):
    def generate_signatures(batches):
        for batch in batches:
            values = batch["text"].cast("int64").to_numpy()
            for hashes in (
                values + 10**6,
                np.where(values < 100, values // 2, -values),
                0 * values - 1,
            ):
                yield values << 8, hashes * 0x1E3779B97F4A7C15

    docs = spark.range(0, 4000, 1, 3).selectExpr("string(id % 2000) as text")
    counts = (
        find_shared_signatures(docs, generate_signatures, 12_000, 1000, 0.5)
        .groupBy("signature")
        .count()
        .toArrow()["count"]
        .to_numpy()
    )
    assert (
        sorted(counts[counts > 1]) == [2] * 50 + [2000]
        and 0 < (counts == 1).sum() < 500
    )


@pytest.mark.parametrize(
    "limit", [2**20, 64], ids=["verdicts broadcast", "verdicts too large"]
)
def test_drop_near_duplicates_keeps_one_row_per_component(spark, limit):
    text, other_text, null_id_text = (
        generate_text(random.Random(seed), 100) for seed in range(1, 4)
    )
    expected_rows = [
        (1, text + " end"),
        (4, other_text),
        (None, null_id_text),
        (6, None),
        (6, None),
        (7, ""),
        (8, make_long_text()),
    ]
    duplicate_rows = [
        (2, text),
        (None, text),
        (4, other_text),
        (5, other_text.upper()),
        (None, null_id_text),
        (9, make_long_text() + " more"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*duplicate_rows, *expected_rows])
    )
    with settings(spark, {BROADCAST_BYTES_CONF: limit}):
        deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row[:2] for row in deduped_df.collect()), key=repr) == sorted(
        expected_rows, key=repr
    )


def test_empty_tables(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
    assert (
        near_duplicate_vectors(
            spark.createDataFrame([], "vec_id long, embedding array<float>")
        ).collect()
        == []
    )


def rotate_vectors(rng, vectors, cosines):
    """Return unit vectors with the given cosine similarities to the unit-length ``vectors``."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def random_unit_vectors(rng, n_vectors):
    vectors = rng.normal(size=(n_vectors, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_forest_finds_links_in_pairs_and_clusters(spark):
    rng = np.random.default_rng(9)
    base_vectors = random_unit_vectors(rng, 400)
    neighbors = rotate_vectors(rng, base_vectors[:300], rng.uniform(0.94, 0.96, 300))
    cluster = rotate_vectors(rng, base_vectors[[399] * 200], rng.uniform(0.96, 1, 200))
    vectors = np.vstack(
        [
            base_vectors,
            3 * neighbors,
            cluster,
            base_vectors[[398] * 100],
            base_vectors[:5],
        ]
    ).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    embeddings_df = spark.createDataFrame(
        list(zip(ids, vectors.tolist())), "vec_id long, embedding array<float>"
    )
    actual = links_by_id(
        near_duplicate_vectors(embeddings_df, leaf_size=16, recall=0.999999).collect()
    )
    assert actual == brute_force.compute_degrees_and_components(
        ids, brute_force.cosine_adjacency(vectors, 0.95)
    )


@pytest.mark.parametrize("n_vectors", [100, 10**6, 10**10])
def test_forest_meets_target_recall_at_threshold_for_any_size(n_vectors):
    rng = np.random.default_rng(10)
    forest = RandomProjectionForest.fit(
        random_unit_vectors(rng, min(n_vectors, 8192)),
        n_vectors,
        0.95,
        0.99,
        512,
        0.05,
        seed=0,
    )
    vectors = random_unit_vectors(rng, 1000)
    base_assignments, rotated_assignments = (
        {pair for rows, leaves in forest.leaves(batch) for pair in zip(rows, leaves)}
        for batch in (vectors, rotate_vectors(rng, vectors, np.full(1000, 0.95)))
    )
    assert len({row for row, _ in base_assignments & rotated_assignments}) >= 980
    assert len(base_assignments) > len(forest.trees) * len(
        vectors
    ), "some vectors spill into several leaves"


def off_centre_unit_vectors(rng, n_vectors):
    """Return unit vectors with a mean pairwise cosine similarity of 0.75."""
    return rotate_vectors(
        rng, np.full((n_vectors, 64), 1 / 8), np.full(n_vectors, 0.75**0.5)
    )


def test_candidate_pair_fraction_is_small_and_decreases_with_size_for_off_centre_vectors():
    rng = np.random.default_rng(17)
    pair_fractions = []
    for vectors in (
        off_centre_unit_vectors(rng, 20_000),
        off_centre_unit_vectors(rng, 80_000),
    ):
        forest = RandomProjectionForest.fit(
            vectors[:8192], len(vectors), 0.95, 0.99, 256, 0.05, seed=0
        )
        leaf_sizes = np.concatenate(
            [
                np.unique(leaves, return_counts=True)[1]
                for _, leaves in forest.leaves(vectors)
            ]
        )
        pair_fractions.append(leaf_sizes @ (leaf_sizes - 1) / len(vectors) ** 2)
    assert pair_fractions[1] < min(0.1, pair_fractions[0] / 2)


def test_embedding_report_finds_injected_pairs_among_off_centre_vectors(
    spark, tmp_path
):
    rng = np.random.default_rng(18)
    base_vectors = off_centre_unit_vectors(rng, 3000)
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(rng, base_vectors[:600], rng.uniform(0.945, 0.96, 600)),
        ]
    ).astype(np.float32)
    pd.DataFrame({"vec_id": range(3600), "embedding": list(vectors)}).to_parquet(
        tmp_path / "embeddings.parquet"
    )
    actual = (
        jobs.embedding_dedup(spark, str(tmp_path))
        .toArrow()
        .sort_by("vec_id")["n_links"]
        .to_numpy()
    )
    expected = brute_force.cosine_adjacency(vectors, 0.95).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum() > 700


def test_clique_links_are_counted_without_pairwise_comparison(spark):
    class FailOnCompareSimilarity(CosineSimilarity):
        def links(self, items, left, right):
            raise AssertionError("members of a clique were compared")

    member_exprs = [
        "struct(id, id AS content) AS node",
        "2L AS copies",
        "array(1D, id / 9e3) AS item",
    ]
    members_df = spark.range(500).selectExpr(
        *member_exprs, "array(0L, 1L) AS cells", "1 AS load"
    )
    rows = find_verified_links(
        members_df, FailOnCompareSimilarity(0.95), capacity=50
    ).collect()
    assert len(rows) == 500 and {(row.reached.id, row.n_links) for row in rows} == {
        (0, 998)
    }


def test_edge_case_vectors(spark):
    inf, nan = float("inf"), float("nan")
    isolated_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
    ]
    isolated_vectors += [[nan, 1.0], [inf, 1.0], [1.0, 0.0, 0.0]]
    linked_rows = [
        (21, [1e300, 0.0]),
        (20, [1e-300, 0.0]),
        (22, [1.0, 0.1]),
        (22, [1.0, 0.1]),
        (None, [2.0, -0.0]),
    ]
    rows = [*enumerate(isolated_vectors), *linked_rows, (None, [-1.0, 0.0])]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(isolated_vectors)), None]
    ]
    expected += [(vec_id, 4, 20, vec_id == 20) for vec_id, _ in linked_rows]
    assert sorted(
        map(tuple, near_duplicate_vectors(embeddings_df).collect()), key=repr
    ) == sorted(expected, key=repr)


def test_embedding_report_matches_brute_force(spark, tiny_dir):
    vectors = pd.read_parquet(f"{tiny_dir}/embeddings.parquet")
    expected = brute_force.compute_degrees_and_components(
        vectors.vec_id.tolist(),
        brute_force.cosine_adjacency(list(vectors.embedding), 0.95),
    )
    assert links_by_id(jobs.embedding_dedup(spark, tiny_dir).collect()) == expected
