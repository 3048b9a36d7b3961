"""Turn raw documents into token IDs: toxicity filtering, line and near-duplicate removal, source mixing, encoding.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the directory of the input tables.
Every stage except the last preserves the ``documents`` schema and passes extra columns through unchanged,
regardless of their names. No stage truncates long texts, and empty input produces empty output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from factorloom.llm import bpe, toxicity
from factorloom.llm.documents import WORD_PATTERN, sanitized_text
from factorloom.llm.jaccard_join import drop_near_duplicates
from factorloom.llm.jobs import DEFAULT_MIXTURE, TOXICITY_THRESHOLD, read_table
from factorloom.llm.line_dedup import drop_repeated_lines
from factorloom.llm.mixing import mix
from factorloom.session import materialize
from factorloom.sources.tables import OutputFolder

INPUTS = ("documents", "labels")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Rows are scored on text alone, so duplicate rows and null IDs get no special handling. Null and empty
    texts are kept, and rows scoring exactly the threshold are dropped. If there are no labels, all rows are kept.
    """
    spans_df = toxicity.spans_from_labels(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(
        docs, toxicity.ToxicityModel.fit(spans_df), TOXICITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicate line only in the document with the lowest ID, and update ``n_chars`` to match.

    No rows are dropped. Rows tied on the lowest ID all keep the line, and null IDs sort last. Null text stays
    null, and a text with all its lines removed becomes an empty string.
    """
    deduped_df = drop_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("given"))
    )
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("given.n_chars"))
    doc = col("given").withField("text", col("text")).withField("n_chars", n_chars)
    return deduped_df.select(doc.alias("doc")).select("doc.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    Duplicate rows collapse to one, ties on ID are broken by a hash of the text, and null IDs sort last. Texts
    that are null or have no words never match, so they are all kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document up to twice with its original ID.

    Null is treated as its own source. Ties on size are broken by a seeded hash, and duplicate rows are sampled
    as one. Texts that are null or have no words, such as those emptied by line deduplication, contribute
    nothing and are dropped.
    """
    return mix(docs, DEFAULT_MIXTURE).where(sanitized_text().rlike(WORD_PATTERN))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as byte-level BPE token IDs and flag whether the round trip is lossless.

    Null text produces no tokens. Duplicate rows and null IDs get no special handling. Of the input columns,
    only ``doc_id``, ``lang`` and ``source`` are kept.
    """
    decoded_df = bpe.round_trip(docs, bpe.RankVocabulary.load())
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    is_lossless = (col("decoded") == sanitized_text().cast("binary")).alias(
        "is_lossless"
    )
    return decoded_df.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", is_lossless
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def _check_inputs(out: OutputFolder, sf_dir: str) -> None:
    """Record each input table's row count and checksum, and raise if they differ from the run being resumed."""
    agg_exprs = "count(*) as n_rows", "sum(decimal(hash(xxhash64(*)))) as checksum"
    stats = [
        read_table(out.spark, sf_dir, name).selectExpr(f"'{name}' as input", *agg_exprs)
        for name in INPUTS
    ]
    stats_df = materialize(reduce(DataFrame.unionByName, stats))
    if changed := set(stats_df.collect()) - set(
        out.write("inputs", stats_df).collect()
    ):
        names = " and ".join(sorted(row.input for row in changed))
        raise ValueError(f"{out.path} holds a run on other {names}; use a new folder.")


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as a Parquet table for the next stage.

    Rerunning with the same ``out_dir`` resumes after the last fully written stage, or raises ``ValueError``
    if the input tables have changed.
    """
    out, docs = OutputFolder.at(spark, out_dir, resume=True), read_table(
        spark, sf_dir, "documents"
    )
    if out_dir is not None:
        _check_inputs(out, sf_dir)
    for name, stage in STAGES:
        docs = out.write(name, lambda: stage(spark, docs, sf_dir))
    return docs
