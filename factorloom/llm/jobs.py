"""Jobs that run each corpus operator on the tables in a data directory and return one row per document.

The tables are ``documents``, ``labels`` and ``embeddings``, each stored as ``<name>.parquet``. Large operator
outputs, such as texts or token ids, are reported as digests.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
)

from factorloom.llm import bpe, quality, token_store, toxicity
from factorloom.llm.embedding_dedup import near_duplicate_vectors
from factorloom.llm.jaccard_join import jaccard_join
from factorloom.llm.language_id import LanguageModel, identify_language
from factorloom.llm.line_dedup import drop_repeated_lines
from factorloom.llm.mixing import Mixture, plan_mix
from factorloom.llm.ragged import RaggedArray
from factorloom.llm.secret_scan import KNOWN_FORMS, RANDOM, find_secrets
from factorloom.llm.token_counts import MergeTable, count_tokens
from factorloom.sources.tables import OutputFolder

DEFAULT_MIXTURE = Mixture(weights=(5, 2, 1), budget=1.5, max_repeats=2)
TOXICITY_THRESHOLD = 0.7
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet input. If the session has no Arrow batch size configured, set one suited to long texts."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "8m")
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_rows(spark, f"{data_dir}/{name}.parquet")


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _checksums(lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list of ids, encoded as little-endian unsigned 32-bit integers."""
    ids, offsets = RaggedArray.from_lists(lists)
    return pa.array(
        [
            zlib.crc32(ids[start:end].astype("<u4"))
            for start, end in zip(offsets, offsets[1:])
        ],
        pa.int64(),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights cycling 5, 2, 1 and a budget of 150% of all words."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), DEFAULT_MIXTURE)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents, and report the line counts and a digest of the remaining text."""
    deduped = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", digest)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's link count, connected component and keep flag at a cosine similarity of at least 0.95."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def bpe_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    vocabulary = bpe.RankVocabulary.load("byte_bpe_50k.tiktoken")
    decoded = bpe.round_trip(
        read_table(spark, data_dir, "documents"), vocabulary, packed=True
    )
    return decoded.select(
        "doc_id",
        (octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the tokenized corpus to the ORC store ``tokens``, and report each document's offset, length and checksum."""
    path = f"{OutputFolder.at(spark, out_dir).path}/tokens"
    token_store.write_tokens(
        read_table(spark, data_dir, "documents"), path, "word_bpe_49k.json", end_id=1
    )
    checksum = arrow_udf(_checksums, "long")("token_ids").alias("ids_crc32")
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language, training on three quarters of the documents and holding out the rest."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(2, 4)
    )
    predictions = identify_language(docs, LanguageModel.fit(docs.where("NOT held_out")))
    rejected = (col("language") != col("nearest")).alias("rejected")
    return predictions.select(
        "doc_id", "held_out", col("nearest").alias("lang_pred"), "score", rejected
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's toxicity score and toxic spans, training on two thirds of the labels and holding out the rest."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, 3)
    annotated = toxicity.spans_from_labels(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = toxicity.score_toxicity(docs, toxicity.ToxicityModel.fit(annotated))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        to_json("spans").alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's word and repetition counts, tokenizer fertility, and whether it passes the quality filters."""
    evaluated = quality.judge_quality(
        quality.measure_quality(read_table(spark, data_dir, "documents"))
    )
    reasons = array_join("rejected_for", ",").alias("rejected_for")
    return evaluated.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", *quality.BANDS, reasons
    )


def shingle_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's component and link count at a Jaccard similarity of at least 0.9 on three-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's bytes and byte-level BPE tokens, and flag texts that exceed a 1,024-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        MergeTable.load("byte_bpe_50k.json"),
        1024,
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each text for secrets, and report counts by kind, a digest of the known-format spans, and all spans."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    scanned = find_secrets(
        read_table(spark, data_dir, "documents"),
        bpe.RankVocabulary.load("byte_bpe_50k.tiktoken"),
    )
    digest = sha2(
        format_spans(F.filter("secrets", lambda span: span.kind != RANDOM)), 256
    ).alias("base_sha256")
    spans = format_spans(col("secrets")).alias("spans")
    return scanned.select(
        "doc_id", *map(count_secrets, KNOWN_FORMS), digest, spans, count_secrets(RANDOM)
    )
