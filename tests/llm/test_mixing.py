import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import isnull, lit, pmod, xxhash64

from factorloom.llm import jobs
from factorloom.llm.documents import row_key
from factorloom.llm.mixing import OFFSET_STEPS, Mixture, mix, plan_mix
from tests.llm import brute_force
from tests.llm.made_up import (
    create_documents_df,
    make_long_text,
    with_conflicting_columns,
)
from tests.support import SMALL_BLOCKS_CONF, to_pandas, settings


def assert_plan_matches_mixture(plan, weights, mixture):
    rows_by_source = dict(iter(plan.fillna({"source": "null"}).groupby("source")))
    sizes = {source: rows["size"].sum() for source, rows in rows_by_source.items()}
    targets = brute_force.compute_mix_targets(
        sizes, weights, mixture.budget, mixture.max_repeats
    )
    for source, rows in rows_by_source.items():
        expected_copies = targets[source] / max(sizes[source], 1)
        assert set(rows.source_size) == {sizes[source]} and np.allclose(
            rows.target, targets[source]
        )
        assert rows.copies.between(
            np.floor(expected_copies), np.ceil(expected_copies)
        ).all()
        assert abs(rows.taken.sum() - targets[source]) <= rows["size"].max()


def test_default_mixture_meets_targets(spark, sample_dir):
    plan = to_pandas(jobs.source_mix(spark, sample_dir))
    assert_plan_matches_mixture(
        plan,
        dict(zip(sorted(set(plan.source)), cycle([5, 2, 1]))),
        jobs.DEFAULT_MIXTURE,
    )
    assert plan.doc_id.is_unique and plan.taken.sum() == pytest.approx(
        1.5 * plan["size"].sum(), rel=0.02
    )


def test_mix_is_independent_of_partitioning_with_edge_cases_and_skew(spark):
    rng = random.Random(7)
    sources = ["", "B", "a", "é", "～", "🙂", None]
    rows = [
        (n, "w " * rng.randint(1, 30), None, rng.choice([*sources, *"aaaa"]))
        for n in range(600)
    ]
    rows += [(None, "no id", None, "a"), *[(3, "same row", None, "B")] * 2]
    rows += [(700, None, None, "a"), (701, " ", None, "c")]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    mixture = Mixture((5, 2, 1), budget=1.2)
    plan = to_pandas(plan_mix(docs, mixture))
    sorted_sources = ["", "B", "a", "c", "é", "～", "🙂", "null"]
    assert_plan_matches_mixture(
        plan, dict(zip(sorted_sources, cycle([5, 2, 1]))), mixture
    )
    assert sorted(plan["size"]) == sorted(
        len(brute_force.words(row[1])) for row in rows
    )

    with settings(
        spark,
        SMALL_BLOCKS_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        mixed = to_pandas(mix(docs.repartition(5), mixture))
    assert list(mixed) == docs.columns and set(mixed.copies) == {"mine"}
    assert Counter(mixed.doc_id.fillna(-1)) == Counter(
        plan.doc_id.fillna(-1).repeat(plan.copies)
    )


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (1, make_long_text(), None, "unlisted"),
        (2, "two words", None, "web"),
        (3, "one", None, None),
    ]
    plan = to_pandas(
        plan_mix(
            create_documents_df(spark, rows),
            Mixture({"web": 1, None: 1}, max_repeats=3),
        )
    ).sort_values("doc_id")
    assert plan["size"].tolist() == [770_000, 2, 1] and plan.taken.tolist() == [0, 6, 3]


def test_empty_input_returns_empty_mix(spark):
    assert mix(create_documents_df(spark, []), Mixture([1])).collect() == []


@pytest.mark.parametrize("weights", [[], [1, -1], {"web": float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        Mixture(weights)


def test_source_mix_report_matches_systematic_sampling(spark, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents")
    offset = (
        pmod(xxhash64(isnull("source"), "source", lit(0)), lit(OFFSET_STEPS))
        / OFFSET_STEPS
    )
    tiebreaker = xxhash64(row_key("doc_id", "source", "text"), lit(0))
    sampling_keys = to_pandas(
        docs.select("doc_id", offset.alias("offset"), tiebreaker.alias("lot"))
    )
    for _, source_rows in (
        to_pandas(jobs.source_mix(spark, sample_dir))
        .merge(sampling_keys)
        .groupby("source")
    ):
        position = source_rows.offset.iloc[0]
        for row in source_rows.sort_values(["size", "lot"]).itertuples():
            prev_position = position
            position = position + row.target / row.source_size
            assert row.taken == row.size * (int(position) - int(prev_position))
