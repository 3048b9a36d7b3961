import random
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm import crf
from factorloom.llm.components import connected_components, local_roots
from factorloom.llm.links import intersection_sizes
from factorloom.llm.partenum import PartEnum
from factorloom.llm.perfect_hash import PerfectHash, hash_keys
from factorloom.llm.pieces import BoundedCache
from factorloom.llm.ragged import RaggedArray, lengths_to_offsets, hash_integers
from factorloom.llm.words import hash_words, split_words
from tests.llm import brute_force

hypothesis_settings = settings(deadline=None, max_examples=60)


def make_ragged(sequences, dtype=np.int64) -> RaggedArray:
    return RaggedArray(
        np.array([value for row in sequences for value in row], dtype),
        lengths_to_offsets(list(map(len, sequences))),
    )


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 5))))
def test_ragged_array_operations_apply_per_sequence(sequences):
    ragged = make_ragged(sequences)
    distinct, counts = ragged.tallied()
    assert ragged.reduced().tolist() == list(map(sum, sequences))
    assert ragged.where(ragged.values > 2).to_lists().to_pylist() == [
        [x for x in row if x > 2] for row in sequences
    ]
    assert distinct.to_lists().to_pylist() == [sorted(set(row)) for row in sequences]
    assert counts.tolist() == [
        row.count(value) for row in sequences for value in sorted(set(row))
    ]


@hypothesis_settings
@given(st.lists(st.text("ab é\t\n\r\x0b\x0c\x1c\x85\xa0")))
def test_words_are_split_on_ascii_whitespace_only(texts):
    vocabulary, word_ids = split_words(pa.array(["sliced off", *texts])[1:])
    assert word_ids.with_values(
        vocabulary.take(word_ids.values)
    ).to_lists().to_pylist() == list(map(brute_force.words, texts))


def test_word_hashes_match_only_for_equal_words():
    stems = ["a" * length for length in range(20)]
    texts = [
        "",
        "end",
        "start ",
        "\n",
        *(f"{stem} {stem}b\t{stem}\x00 b{stem} {stem}é" for stem in stems),
        "end",
    ]
    hashes = hash_words(pa.array(texts))
    words = list(map(brute_force.words, texts))
    assert hashes.lengths.tolist() == list(map(len, words))
    assert (
        len(set(hashes.values))
        == len(set(sum(words, [])))
        == len(set(zip(hashes.values, sum(words, []))))
    )


@pytest.mark.parametrize("n_keys", [0, 1, 2, 65, 20_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = hash_keys(str(number).encode() for number in range(n_keys))
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert 64 * len(perfect_hash.bits) <= 3.5 * n_keys + 1000
    assert perfect_hash.slots(~keys).max(initial=0) < max(n_keys, 1)


def test_perfect_hash_distinguishes_partially_equal_keys_and_rejects_duplicates():
    keys = np.array([[7, 1], [7, 2], [8, 2]])
    assert sorted(PerfectHash.build(keys).slots(keys)) == [0, 1, 2]
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(keys[[0, 0]])


def test_bounded_cache_returns_correct_results_when_full():
    misses = []
    cache = BoundedCache(
        lambda strings: misses.extend(strings) or list(map(len, strings)), room=200
    )
    assert [cache(["a"]), cache(["a", "bb"]), cache(["bb", "a"])] == [
        [1],
        [1, 2],
        [2, 1],
    ]
    assert misses == ["a", "bb", "bb"]


def test_intersection_sizes_match_python_sets():
    rng = random.Random(1)
    sets = [set(rng.sample(range(6000), size)) for size in (0, 1, 3000, 5000, 40, 4000)]
    counts = intersection_sizes(make_ragged(sets), slice(0, 3), slice(3, 6))
    assert counts.tolist() == [
        [len(left & right) for right in sets[3:]] for left in sets[:3]
    ]


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "0.9"])
@pytest.mark.parametrize(
    "parts, errors, surplus", [(3, 1, 0.15), (3, 1, 0), (5, 2, 0.15), (1, 0, 0)]
)
def test_signature_overlap_at_threshold_exceeds_slack_of_both_sets(
    threshold, parts, errors, surplus
):
    scheme, rng, sets = (
        PartEnum(Fraction(threshold), parts, errors, surplus),
        random.Random(2),
        [],
    )
    for union_size in list(range(10, 200)) * 5:
        features = rng.sample(range(10**9), union_size)
        hamming_distance = int(union_size * (1 - scheme.threshold))
        n_left_only = rng.choice(
            [0, hamming_distance // 2, rng.randint(0, hamming_distance)]
        )
        sets += [
            features[: union_size - hamming_distance + n_left_only],
            features[n_left_only:],
        ]
    features = make_ragged(sets)
    signatures_by_set = [{} for _ in sets]
    for bands, slacks, signatures in scheme.signatures(
        features.with_values(hash_integers(features.values))
    ):
        for by_band, band, slack, set_signatures in zip(
            signatures_by_set, bands, slacks, signatures.to_lists().to_pylist()
        ):
            by_band |= {band: (slack, set(set_signatures))} if set_signatures else {}
    for i in range(0, len(sets), 2):
        band = np.searchsorted(scheme.band_tops(), max(len(sets[i]), len(sets[i + 1])))
        (slack, set_signatures), (other_slack, other_signatures) = (
            signatures_by_set[i][band],
            signatures_by_set[i + 1][band],
        )
        assert len(set_signatures & other_signatures) > max(slack, other_slack) >= 0


def test_forward_backward_matches_exhaustive_enumeration():
    rng, coupling = np.random.default_rng(3), 1.7
    sequences = [rng.normal(0, 3, length) for length in (1, 0, 7, 2, 8)]
    posterior = crf.forward_backward(make_ragged(sequences, float), coupling)
    marginals = []
    log_partition = 0
    for emissions in sequences:
        tags = np.array(list(product([0, 1], repeat=len(emissions))))
        weights = np.exp(
            tags @ emissions + coupling * (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        )
        marginals += list(weights @ tags / weights.sum())
        log_partition += np.log(weights.sum())
    np.testing.assert_allclose(posterior.marginals(), marginals)
    assert posterior.log_partition() == pytest.approx(log_partition)


def test_crf_learns_coupling_between_adjacent_tags():
    """Feature 2 is tagged only when adjacent to feature 1, which only the coupling weight can model."""
    features = np.array([[0, 1, 2, 0, 0, 2, 0] * 30])
    tags = make_ragged([[0, 1, 1, 0], [0, 0, 0]] * 30)
    weights = crf.fit(features, np.ones(1), tags, penalty=0.01)
    posterior = crf.forward_backward(
        tags.with_values(weights.evidence(features, np.ones(1))), weights.coupling
    )
    assert (
        weights.coupling > 2
        and np.abs(posterior.marginals() - tags.values).max() < 0.05
    )


def test_connected_components_with_path_star_self_loop_and_duplicate_edges(spark):
    path = random.Random(4).sample(range(20), 20)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 99) for leaf in range(30, 99)),
        (25, 25),
        (27, 26),
        (27, 26),
    ]
    expected = (
        {node: 0 for node in range(1, 20)}
        | {node: 30 for node in range(31, 100)}
        | {27: 26}
    )
    assert (
        dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long")
            ).collect()
        )
        == expected
    )
    assert local_roots(100, *np.array(edges).T).tolist() == [
        expected.get(node, node) for node in range(100)
    ]
