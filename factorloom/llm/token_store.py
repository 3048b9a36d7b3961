"""Store a tokenized corpus as ORC files in ``doc_id`` order, and read all or part of it back.

Each shard is one file covering a range of ids. ORC stores ids, lengths and tokens with integer run-length
encoding, in stripes that tasks read in parallel. Stripe statistics, a row index and Bloom filters on
``doc_id`` let predicate pushdown skip nearly all non-matching data. A manifest with one row per shard
records the shard's global token offset; it is written last, so it also marks the store as complete.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    octet_length,
    spark_partition_id,
)
from tokenizers import Tokenizer

from factorloom.llm.documents import row_key, map_text_blocks
from factorloom.llm.pieces import make_piecewise_encoder, read_vocabulary
from factorloom.llm.ragged import RaggedArray
from factorloom.llm.words import to_python_list

ENCODED_SCHEMA = "doc_id long, offset long, n_tokens long, token_ids array<int>"
MANIFEST_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, start long"
# Rows per row index entry and per Bloom filter. This is the minimum that ORC allows.
INDEX_STRIDE = 1000
# Latin, Greek and Cyrillic letters, none of which Unicode normalisation combines with a neighbour.
PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
# Pipeline steps of the public tokenizers that keep words and drop whitespace. None looks past a piece boundary.
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def _supports_piecewise_encoding(tokenizer_json: bytes) -> bool:
    """Return whether this kind of tokenizer always produces the same ids for piecewise and whole-text encoding."""
    spec = json.loads(Tokenizer.from_buffer(tokenizer_json).to_str())
    normalizers = (spec["normalizer"] or {"normalizers": []}).get(
        "normalizers", [spec["normalizer"]]
    )
    *splits, last_step = (spec["pre_tokenizer"] or {}).get("pretokenizers") or [
        spec["pre_tokenizer"] or {}
    ]
    if (
        last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or spec["model"].get("dropout")
    ):
        return False
    for token in spec["added_tokens"]:
        has_match_options = any(
            token[option]
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
        if has_match_options or not re.fullmatch(r"[<\[][^\s.,]+", token["content"]):
            return False
    if last_step["use_regex"]:
        return not (splits or normalizers)
    return splits == [WORD_SPLIT] and all(
        step in WORD_NORMALIZERS for step in normalizers
    )


def _make_piece_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """Build a piece encoder that maps plain-letter words through a precomputed translation table and passes
    them directly to the model. This skips normalisation and pre-tokenization, which cost far more than merging.
    """

    def pre_tokenize(text):
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    space_prefix = "".join(pre_tokenize(" a")).removesuffix("a")
    probes = {letter: pre_tokenize(f" a{letter}a") for letter in PLAIN_LETTERS}
    char_map = {
        ord(letter): words[0][len(space_prefix) + 1 : -1]
        for letter, words in probes.items()
        if len(words) == 1
    }
    is_plain_word = re.compile(
        f" [{''.join(map(chr, char_map))}]+" if char_map else "(?!)"
    ).fullmatch
    char_map[ord(" ")] = space_prefix
    tokenize = tokenizer.model.tokenize

    def encode_piece(piece):
        if is_plain_word(piece):
            return [token.id for token in tokenize(piece.translate(char_map))]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    return lambda pieces: [
        array("i", encode_piece(piece)).tobytes() for piece in pieces
    ]


def make_text_encoder(
    tokenizer_json: bytes, is_piecewise: bool | None = None
) -> Callable[[pa.StringArray], pa.ListArray]:
    """Build a text encoder backed by ``tokenizers``, using piecewise encoding where it produces the same ids.

    Detecting piecewise support parses the whole vocabulary, so tasks receive a precomputed ``is_piecewise``.
    """
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_whole_texts(texts):
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in to_python_list(texts)
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    if is_piecewise is None:
        is_piecewise = _supports_piecewise_encoding(tokenizer_json)
    return (
        make_piecewise_encoder(_make_piece_encoder(tokenizer))
        if is_piecewise
        else encode_whole_texts
    )


def _shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """Return the shard count needed to average at most ``shard_bytes``, rounded up to a multiple of the core count."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    return n_cores * math.ceil(n_bytes / shard_bytes / n_cores)


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{ENCODED_SCHEMA}, shard int").orc(f"{path}/shards")


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str = "word_bpe_49k.json",
    folder: str | None = None,
    end_id: int = 1,
    shard_bytes: int = 2**27,
    stripe_bytes: int = 2**23,
) -> None:
    """Encode each text in full, append ``end_id``, and write a new store at ``path``, which must be unused.

    A null or empty text is stored as ``end_id`` alone. Rows with duplicate ids are all stored, in an order
    determined by their texts, and null ids sort last. Columns other than ``doc_id`` and ``text`` are ignored.
    Each shard covers about ``shard_bytes`` of text and is split into stripes of about ``stripe_bytes``.
    """
    tokenizer_json = read_vocabulary(tokenizer, folder)
    is_piecewise = _supports_piecewise_encoding(tokenizer_json)

    def encode_shard(blocks):
        encode = make_text_encoder(tokenizer_json, is_piecewise)
        token_offset = 0
        for block in blocks:
            ids, bounds = RaggedArray.from_lists(encode(block["text"]))
            ids_with_eos = RaggedArray(
                np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
            )
            yield {
                "doc_id": block["doc_id"],
                "offset": token_offset + ids_with_eos.bounds[:-1],
                "n_tokens": ids_with_eos.lengths,
                "token_ids": ids_with_eos.to_lists(),
            }
            token_offset += len(ids_with_eos.values)

    keyed_df = docs.select(col("doc_id").cast("long"), "text", row_key().alias("row"))
    sort_keys = ["row.id", "row.content"]
    sorted_df = keyed_df.repartitionByRange(
        _shard_count(docs, shard_bytes), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    encoded_df = map_text_blocks(
        sorted_df, ["doc_id"], encode_shard, ENCODED_SCHEMA
    ).withColumn("shard", spark_partition_id())
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": INDEX_STRIDE,
        "orc.row.index.stride": INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
    }
    encoded_df.write.options(**orc_options).orc(f"{path}/shards")

    by_shard = _read_shards(docs.sparkSession, path).groupBy("shard")
    manifest_df = by_shard.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    shard_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    manifest_df.withColumn("start", shard_offset).write.orc(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard with its id range, document and token counts, and global token offset."""
    return spark.read.schema(MANIFEST_SCHEMA).orc(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    No shuffle is needed, and filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    shard_offsets_df = broadcast(read_manifest(spark, path).select("shard", "start"))
    start = (col("start") + col("offset")).alias("start")
    return (
        _read_shards(spark, path)
        .join(shard_offsets_df, "shard")
        .select("doc_id", start, "n_tokens", "token_ids")
    )
