"""Test that broadcast, Bloom-filtered and shuffle joins attach the same attributes to documents."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from factorloom.llm.documents import row_key
from factorloom.llm.facts import (
    ROOMY_LOAD,
    with_bloom_filter_flag,
    join_document_attributes,
)
from factorloom.session import BROADCAST_BYTES_CONF, materialize
from tests.llm.made_up import create_documents_df, with_conflicting_columns
from tests.support import settings


@pytest.mark.parametrize(
    "limit", [2**20, 500, 0], ids=["broadcast", "filtered", "shuffled"]
)
def test_all_join_strategies_return_same_rows(spark, limit):
    rows = [(n, f"text {n}") for n in range(300)] + [
        (3, "text 3"),
        (3, None),
        (None, None),
        (None, ""),
        (4, None),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "passes", lit("mine")
    )
    matching_docs = docs.where("doc_id % 3 = 0 OR doc_id IS NULL")
    attributes = materialize(
        matching_docs.select(row_key().alias("row"), lit(7).alias("fact")).distinct()
    )
    expected = [(n, text, "mine", None if n and n % 3 else 7) for n, text in rows]

    def count_joined_rows(how):
        joined = join_document_attributes(docs, row_key(), attributes, how)
        return Counter(
            map(
                tuple,
                joined.select("doc.doc_id", "doc.text", "doc.passes", "fact").collect(),
            )
        )

    with settings(spark, {BROADCAST_BYTES_CONF: limit}):
        assert count_joined_rows("left") == Counter(expected)
        assert count_joined_rows("inner") == Counter(row for row in expected if row[-1])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = (
        spark.range(50_000)
        .selectExpr("id as doc_id", "string(id) as text")
        .select(row_key().alias("row"))
    )
    candidates = with_bloom_filter_flag(
        keys, keys.where("row.id < 4000"), 4000 // ROOMY_LOAD
    ).where("passes")
    true_positives, false_positives = candidates.selectExpr(
        "count_if(row.id < 4000)", "count_if(row.id >= 4000)"
    ).first()
    assert true_positives == 4000 and false_positives < 460
