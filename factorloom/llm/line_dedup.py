"""Deduplicate lines across documents by probing a sharded minimal perfect hash.

Only 128-bit line hashes are shuffled and counted. Hashes found in multiple documents are indexed: each
shard is a perfect hash into arrays of fingerprints, document counts and ids of the documents that keep
each line, at about 21 bytes per line. If the measured index size is small enough, it is broadcast and no
text is shuffled. Otherwise the index stays distributed and the probes are shuffled to its shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    least,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from factorloom.llm.documents import (
    id_sort_key,
    row_key,
    map_text_blocks,
    sanitized_text,
)
from factorloom.llm.facts import join_document_attributes
from factorloom.llm.perfect_hash import PerfectHash, hash_keys
from factorloom.llm.ragged import RaggedArray, lengths_to_offsets
from factorloom.operators.blocks import CogroupedTables, per_group
from factorloom.session import get_broadcast_threshold, materialize

BYTES_PER_KEY = 21
SHARD_ARRAYS = {
    "bits": "long",
    "levels": "long",
    "fingerprints": "long",
    "counts": "int",
    "keepers": "long",
}


def _hash_lines(texts: pa.Array, min_length: int) -> tuple[RaggedArray, np.ndarray]:
    """Return per-text line numbers and key hashes for lines whose key has at least ``min_length`` code points."""
    line_numbers, counts = [], []

    def iter_line_keys():
        for text in texts:
            start = len(line_numbers)
            # On bytes, ``lower`` affects only A to Z and ``strip`` removes only ASCII whitespace.
            for line_number, line in enumerate(
                text.as_buffer().to_pybytes().lower().split(b"\n")
            ):
                key = line.strip()
                if len(key) >= 4 * min_length or len(key.decode()) >= min_length:
                    line_numbers.append(line_number)
                    yield key
            counts.append(len(line_numbers) - start)

    hashes = hash_keys(iter_line_keys())
    return (
        RaggedArray(np.array(line_numbers, np.int32), lengths_to_offsets(counts)),
        hashes,
    )


def _hashes(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()])


def _build_shard(keys: pa.Table) -> dict:
    perfect_hash = PerfectHash.build(_hashes(keys))
    keys_by_slot = keys.take(np.argsort(perfect_hash.slots(_hashes(keys))))
    arrays = [
        perfect_hash.bits,
        perfect_hash.levels,
        *(keys_by_slot[name].to_numpy() for name in ("high", "count", "keeper")),
    ]
    return {name: [values] for name, values in zip(SHARD_ARRAYS, arrays)}


class _Shard:
    """One row of the index, deserialised for lookups."""

    def __init__(self, shards: pa.Table, row: int):
        arrays = (shards[name][row].values.to_numpy() for name in SHARD_ARRAYS)
        bits, levels, self.fingerprints, self.counts, self.keepers = arrays
        self.hash = PerfectHash(bits, levels)

    def drops(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        slots = self.hash.slots(hashes)
        is_indexed = self.fingerprints[slots] == hashes[:, 0]
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.keepers[slots] != doc_ids)
        )


@dataclass(frozen=True)
class LineIndex:
    """Index of the line keys found in two or more documents, stored as one row of arrays per shard."""

    shards: DataFrame
    n_shards: int
    n_keys: int
    min_length: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_length: int = 10, keys_per_shard: int = 2**16
    ) -> LineIndex:
        """Index the keys of at least ``min_length`` code points.

        A line's key is the line with leading and trailing ASCII whitespace stripped and A to Z lower-cased.
        """

        def extract_distinct_doc_keys(blocks):
            for block in blocks:
                line_numbers, hashes = _hash_lines(block["text"], min_length)
                doc_keys = pa.table(
                    {
                        "high": hashes[:, 0],
                        "low": hashes[:, 1],
                        "holder": line_numbers.owners(),
                    }
                )
                high, low, doc_indices = (
                    doc_keys.group_by(doc_keys.column_names, use_threads=False)
                    .aggregate([])
                    .columns
                )
                yield {
                    "high": high.to_numpy(),
                    "low": low.to_numpy(),
                    "id": block["id"].take(doc_indices.to_numpy()),
                }

        doc_keys_df = map_text_blocks(
            docs,
            [id_sort_key().alias("id")],
            extract_distinct_doc_keys,
            "high long, low long, id long",
        )
        doc_count = least(count("*"), lit(2**31 - 1)).cast("int")
        key_stats_df = doc_keys_df.groupBy("high", "low").agg(
            doc_count.alias("count"), F.min("id").alias("keeper")
        )
        duplicates_df = materialize(key_stats_df.where("count > 1"))
        n_keys = duplicates_df.count()
        n_shards = max(1, math.ceil(n_keys / keys_per_shard))
        sharded_df = duplicates_df.withColumn("shard", pmod("low", lit(n_shards)))
        schema = ", ".join(
            f"{name} array<{element_type}>"
            for name, element_type in SHARD_ARRAYS.items()
        )
        return cls(
            per_group(sharded_df, ["shard"], _build_shard, schema),
            n_shards,
            n_keys,
            min_length,
        )


def _probe_with_broadcast(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index.shards.toArrow())
    n_shards = index.n_shards
    min_length = index.min_length

    def find_lines_to_drop(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        shards = {
            shard_id: _Shard(broadcast_index.value, row)
            for row, shard_id in enumerate(broadcast_index.value["shard"].to_pylist())
        }
        for ids, texts in batches:
            line_numbers, hashes = _hash_lines(texts, min_length)
            doc_ids = ids.to_numpy()[line_numbers.owners()]
            shard_ids = hashes[:, 1] % n_shards
            drop_mask = np.zeros(len(hashes), bool)
            for shard_id, shard in shards.items():
                in_shard = shard_ids == shard_id
                drop_mask[in_shard] = shard.drops(
                    hashes[in_shard], doc_ids[in_shard], min_documents
                )
            yield line_numbers.where(drop_mask).to_lists()

    dropped_lines = arrow_udf(find_lines_to_drop, "array<int>")(
        id_sort_key(), sanitized_text()
    )
    return docs.select(struct("*").alias("doc"), dropped_lines.alias("dropped"))


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    min_length = index.min_length

    def build_probes(blocks):
        for block in blocks:
            line_numbers, hashes = _hash_lines(block["text"], min_length)
            row_keys = block["row"].take(line_numbers.owners())
            yield {
                "row": row_keys,
                "line": line_numbers.values,
                "high": hashes[:, 0],
                "low": hashes[:, 1],
            }

    def probe_shard(probes, shards):
        doc_ids = probes["row"].combine_chunks().field("id").to_numpy()
        hits = probes.filter(
            _Shard(shards, 0).drops(_hashes(probes), doc_ids, min_documents)
        )
        return {"row": hits["row"], "line": hits["line"]}

    line_schema = "row struct<id: long, content: long>, line int"
    probes_df = map_text_blocks(
        docs,
        [row_key().alias("row")],
        build_probes,
        f"{line_schema}, high long, low long",
    )
    probes_df = materialize(
        probes_df.withColumn("shard", pmod("low", lit(index.n_shards)))
    )
    hits_df = (
        CogroupedTables(probes_df, index.shards, ["shard"])
        .split_left(["row", "line"])
        .apply(probe_shard, line_schema)
    )
    dropped_df = materialize(
        hits_df.groupBy("row").agg(collect_set("line").alias("dropped"))
    )
    return join_document_attributes(docs, row_key(), dropped_df).select(
        "doc", coalesce("dropped", array()).alias("dropped")
    )


def _deduplicated_text() -> Column:
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    retained_text = array_join(
        transform(retained_indices, lambda i: col("lines")[i]), "\n"
    )
    return when(size("dropped") > 0, retained_text).otherwise(col("doc.text"))


def drop_repeated_lines(
    docs: DataFrame, index: LineIndex | None = None, min_documents: int = 2
) -> DataFrame:
    """Remove lines from ``text`` whose key occurs in at least ``min_documents`` documents.

    Each such line is retained only in the document with the smallest ``doc_id``. Every row counts as a
    document, all rows tied for the smallest id keep the line, and null ids sort last. Lines repeated only
    within a single document are retained.

    Adds ``n_lines`` (before deduplication) and ``n_dropped``, overwriting columns with these names. ``index``
    is built from ``docs`` by default. A null or empty text counts as one empty line and is left unchanged;
    a text with all its lines removed becomes empty.
    """
    if min_documents < 2:
        raise ValueError("A line is repeated only if at least 2 documents hold it")
    index = index or LineIndex.build(docs)
    can_broadcast = BYTES_PER_KEY * index.n_keys <= get_broadcast_threshold(
        docs.sparkSession
    )
    probed_df = (_probe_with_broadcast if can_broadcast else _probe_with_shuffle)(
        docs, index, min_documents
    )
    probed_df = probed_df.withColumn(
        "lines", split(coalesce("doc.text", lit("")), "\n")
    )
    doc = col("doc").withField("text", _deduplicated_text())
    doc = doc.withField("n_lines", size("lines").cast("long")).withField(
        "n_dropped", size("dropped").cast("long")
    )
    return probed_df.select(doc.alias("doc")).select("doc.*")
