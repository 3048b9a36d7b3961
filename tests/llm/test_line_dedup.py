from hashlib import sha256

import pandas as pd
import pytest
from pyspark.sql.functions import lit, sha2

from factorloom.llm import jobs, jobs_sql
from factorloom.llm.line_dedup import LineIndex, drop_repeated_lines
from factorloom.session import BLOCK_ROWS_CONF, BROADCAST_BYTES_CONF
from tests.llm import brute_force
from tests.llm.made_up import (
    create_documents_df,
    make_long_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings, sql

SHARDED_CONF = {BROADCAST_BYTES_CONF: 0, BLOCK_ROWS_CONF: 500}
# (doc_id, input text, expected text after deduplication)
CASES = [
    (
        5,
        "Shared footer line\nshort\nÉÉÉÉÉÉÉÉÉÉ\néééééééé9",
        "short\nÉÉÉÉÉÉÉÉÉÉ\néééééééé9",
    ),
    (
        2,
        " shared FOOTER line\r\nshared footer line\nshort",
        " shared FOOTER line\r\nshared footer line\nshort",
    ),
    (
        6,
        "éééééééééé\néééééééé9\n\n\tSHARED FOOTER LINE \n",
        "éééééééééé\néééééééé9\n\n",
    ),
    (7, "éééééééééé", ""),
    (8, "only here, twice\nonly here, twice", "only here, twice\nonly here, twice"),
    (9, "a repeated row\nshared footer line", "a repeated row"),
    (9, "a repeated row\nshared footer line", "a repeated row"),
    (None, "a repeated row\nwithout any id", "without any id"),
    (10, None, None),
    (11, "", ""),
]


def test_report_matches_sql_without_shuffling_text(spark, sample_dir, capsys):
    report = jobs.line_dedup(spark, sample_dir)
    report.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(report, sql(jobs_sql.DEDUPLICATED_LINES, sample_dir))


@pytest.mark.parametrize("limits", [{}, SHARDED_CONF], ids=["broadcast", "sharded"])
def test_dedup_with_multi_shard_index_matches_sql(spark, sample_dir, limits):
    docs = jobs.read_table(spark, sample_dir, "documents")
    index = LineIndex.build(docs, keys_per_shard=50)
    with settings(spark, limits):
        digests = drop_repeated_lines(docs, index).withColumn(
            "kept_sha256", sha2("text", 256)
        )
        expected = sql(jobs_sql.DEDUPLICATED_LINES, sample_dir)
        assert_same_rows(digests.select(*expected), expected)
    assert index.n_shards > 3


@pytest.mark.parametrize("limits", [{}, SHARDED_CONF], ids=["broadcast", "sharded"])
def test_dedup_handles_edge_case_rows(spark, limits):
    cases = [*CASES, (12, make_long_text() + "\nshared footer line", make_long_text())]
    docs = create_documents_df(
        spark, [(doc_id, text, f"{i:02}") for i, (doc_id, text, _) in enumerate(cases)]
    )
    docs = with_conflicting_columns(docs).withColumn("n_lines", lit("replaced"))
    with settings(spark, limits):
        result = drop_repeated_lines(docs).toArrow().sort_by("lang").to_pydict()
    assert list(result) == [*docs.columns, "n_dropped"] and set(result["lines"]) == {
        "mine"
    }
    assert result["text"] == [expected_text for *_, expected_text in cases]
    assert result["n_lines"] == [(text or "").count("\n") + 1 for _, text, _ in cases]
    assert result["n_dropped"] == [1, 0, 1, 1, 0, 1, 1, 1, 0, 0, 1]


def test_min_documents_threshold_is_applied_and_validated(spark):
    docs = create_documents_df(spark, [case[:2] for case in CASES])
    deduped = drop_repeated_lines(docs, min_documents=5).collect()
    assert [row.n_dropped for row in deduped] == [1, 0, 1, 0, 0, 1, 1, 0, 0, 0]
    with pytest.raises(ValueError, match="at least 2"):
        drop_repeated_lines(docs, min_documents=1)


def test_dedup_handles_empty_input(spark):
    assert drop_repeated_lines(create_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    texts = (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )
    expected = []
    for doc_id, deduped_lines in brute_force.deduplicate_lines(texts).items():
        n_lines = texts[doc_id].count("\n") + 1
        expected.append(
            (
                doc_id,
                n_lines,
                n_lines - len(deduped_lines),
                sha256("\n".join(deduped_lines).encode()).hexdigest(),
            )
        )
    assert sorted(jobs.line_dedup(spark, sample_dir).collect()) == expected
