"""Exact self-join of documents on the Jaccard similarity of their word n-grams, using PartEnum signatures.

Documents with identical shingle sets are deduplicated. Signatures unique to one set are filtered out in packed
form. All sets that share a signature are assigned to the cell of one of them, the signature's anchor, so a group
of near-duplicates is compared in a few cells no matter how many signatures it shares. Only documents assigned to
a cell have their shingles shuffled for exact comparison, which is skipped if they share only template text.
Shingles are 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    collect_list,
    count,
    expr,
    flatten,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from factorloom.llm.documents import (
    coalesce_and_materialize,
    row_key,
    map_text_blocks,
    to_struct_array,
    text_column,
)
from factorloom.llm.facts import join_document_attributes
from factorloom.llm.links import (
    distinct_nodes,
    intersection_sizes,
    find_verified_links,
    with_links,
)
from factorloom.llm.partenum import PartEnum
from factorloom.llm.ragged import RaggedArray, hash_integers
from factorloom.llm.seen_twice import SignatureGenerator, find_shared_signatures
from factorloom.llm.templates import set_apart
from factorloom.llm.words import hash_words, window_hashes
from factorloom.operators.skew import join_skew_aware, top_per_group
from factorloom.session import run_concurrently, materialize

TAG_SHIFT = 16


@dataclass(frozen=True)
class WorkloadConfig:
    """Tuning options for partitioning the work. They do not affect the result.

    Each task filters about ``shard_signatures`` signatures, and a ``sampled`` fraction of the documents is used to
    detect hot shards. A shingle is rare within a large group if at most ``rare_holders`` documents contain it.
    A comparison block holds about ``block_shingles`` shingles, each document counting as at least ``least_shingles``.
    """

    sampled: float = 1 / 32
    shard_signatures: int = 2**21
    rare_holders: int = 256
    block_shingles: int = 2**19
    least_shingles: int = 2**9


@dataclass(frozen=True)
class JaccardSimilarity:
    threshold: Fraction

    def links(self, items: RaggedArray, left: slice, right: slice) -> np.ndarray:
        intersection = intersection_sizes(items, left, right).astype(np.int64)
        sizes = items.lengths
        union = sizes[left, None] + sizes[None, right] - intersection
        return (
            self.threshold.denominator * intersection
            >= self.threshold.numerator * union
        )

    def centre(self, items: RaggedArray) -> np.ndarray:
        shingles, counts = np.unique(items.values, return_counts=True)
        return shingles[2 * counts > len(items.lengths)]

    def is_central(self, item: Column, centre: Column) -> Column:
        # Jaccard distance (1 - similarity) is a metric, so use half the maximum distance as the radius.
        numerator, denominator = ((1 + self.threshold) / 2).as_integer_ratio()
        intersection = size(array_intersect(item, centre)).cast("long")
        return (numerator + denominator) * intersection >= numerator * (
            size(item).cast("long") + size(centre)
        )


def shingle_sets(texts: pa.StringArray, width: int) -> RaggedArray:
    """Return each text's distinct ``width``-word shingles after ASCII lowercasing.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    words = hash_words(pc.ascii_lower(texts))
    windows, is_shingle = window_hashes(words, width)
    is_shingle[words.bounds[:-1][words.lengths > 0]] = True
    return windows.where(is_shingle).tallied()[0]


def _hash_sets(sets: RaggedArray) -> np.ndarray:
    """Return a non-negative hash of each set. Its leading bits are the set's *tag*, which can serve as a cell id."""
    return (sets.reduced() >> 1).astype(np.int64)


def _summarise_documents(docs: DataFrame, width: int, scheme: PartEnum) -> DataFrame:
    """Compute each row's ``digest``, shingle and signature counts, and ``spares``.

    ``spares`` packs the number of signatures that can be skipped in each of the row's two bands.
    """

    def summarise(texts):
        sets = shingle_sets(texts, width)
        _, spares, signatures = zip(*scheme.signatures(sets))
        return to_struct_array(
            n_shingles=sets.lengths,
            key=_hash_sets(sets),
            check=sets.with_values(hash_integers(sets.values)).reduced().view(np.int64),
            n_signatures=sum(band_signatures.lengths for band_signatures in signatures),
            spares=spares[0] | spares[1] << 32,
        )

    schema = "n_shingles long, key long, check long, n_signatures long, spares long"
    digest = when(col("set.n_shingles") > 0, struct("set.key", "set.check")).alias(
        "digest"
    )
    summaries = docs.select(
        "doc_id",
        row_key().alias("row"),
        text_column(lambda: summarise, schema).alias("set"),
    )
    return summaries.select(
        "doc_id", "row", digest, "set.n_shingles", "set.n_signatures", "set.spares"
    )


def _make_signature_generator(width: int, scheme: PartEnum) -> SignatureGenerator:
    """Build a generator of holder ids and signatures that deduplicates identical sets within a task.

    A holder id is the set's tag plus one bit identifying which of its two bands produced the signature.
    """

    def generate_signatures(blocks):
        seen_keys = set()
        for block in blocks:
            sets = shingle_sets(block["text"], width)
            keys = _hash_sets(sets)
            is_new = [
                key not in seen_keys and not seen_keys.add(key) for key in keys.tolist()
            ]
            for band_bit, (*_, signatures) in enumerate(
                scheme.signatures(sets.where(np.repeat(is_new, sets.lengths)))
            ):
                yield np.repeat(
                    keys >> TAG_SHIFT << 1 | band_bit, signatures.lengths
                ), signatures.values

    return generate_signatures


def _cells(signatures: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each node to the anchor cells of its shared signatures, skipping the ``spares`` most frequent per band.

    All sets use the same signature ordering, so both sets of a similar pair keep their rarest shared signature.
    """
    signatures = signatures.selectExpr(
        "signature", "holder >> 1 as tag", "int(holder & 1) as upper"
    )
    signature_stats = signatures.groupBy("signature").agg(
        count("*").alias("n_holders"), F.min("tag").alias("anchor")
    )
    ranked = sort_array(
        collect_list(struct("n_holders", "signature", "anchor")), asc=False
    )
    shared = join_skew_aware(
        signatures, signature_stats.where("n_holders > 1"), ["signature"]
    ).repartition("tag")
    anchors_by_band = (
        shared.groupBy("tag", "upper")
        .agg(ranked["anchor"].alias("anchors"))
        .join(nodes, "tag")
    )
    required_anchors = array_distinct(
        expr(
            "slice(anchors, int(spares >> 32 * upper & 2147483647) + 1, size(anchors))"
        )
    )
    cells = array_distinct(flatten(collect_list(required_anchors))).alias("cells")
    return (
        anchors_by_band.groupBy("tag", col("node").alias("row"), "copies")
        .agg(cells)
        .where("size(cells) > 0")
    )


def _link_documents(
    docs: DataFrame, width: int, threshold: float, workload: WorkloadConfig
) -> DataFrame:
    if width < 1:
        raise ValueError("A shingle needs at least one word")
    scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
    docs = docs.select("doc_id", "text")
    summaries = materialize(_summarise_documents(docs, width, scheme))

    def filter_signatures() -> DataFrame:
        n_signatures = summaries.agg(F.sum("n_signatures")).first()[0] or 0
        generator = _make_signature_generator(width, scheme)
        return materialize(
            find_shared_signatures(
                docs,
                generator,
                n_signatures,
                workload.shard_signatures,
                workload.sampled,
            )
        )

    signatures, nodes = run_concurrently(
        docs.sparkSession,
        [filter_signatures, partial(distinct_nodes, summaries, ["spares"])],
    )
    candidates = _cells(
        signatures,
        nodes.selectExpr(
            f"digest.key >> {TAG_SHIFT} as tag", "node", "copies", "spares"
        ),
    )

    def compute_shingles(texts):
        sets = shingle_sets(texts, width)
        return sets.with_values(sets.values.view(np.int64)).to_lists()

    texts = join_document_attributes(
        docs, row_key(), coalesce_and_materialize(candidates), "inner"
    ).select(*candidates.columns, "doc.text")
    members = top_per_group(texts, ["row"], ["row"], 1).withColumn(
        "item", text_column(lambda: compute_shingles, "array<long>")
    )
    load = least(
        greatest(size("item"), lit(workload.least_shingles)),
        lit(workload.block_shingles),
    )
    members = members.select(
        col("row").alias("node"), "tag", "copies", "item", "cells", load.alias("load")
    )
    prune_candidates = partial(
        set_apart, threshold=scheme.threshold, most_holders=workload.rare_holders
    )
    links = find_verified_links(
        members,
        JaccardSimilarity(scheme.threshold),
        workload.block_shingles,
        prune_candidates,
    )
    return with_links(summaries, nodes, links)


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    workload: WorkloadConfig = WorkloadConfig(),
) -> DataFrame:
    """Link all documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``n_links`` (number of other rows directly linked); other columns are dropped.
    There are no false negatives, and the threshold is inclusive. Words are split on ASCII whitespace.

    A text that is null or has no words has no shingles and is never linked. A text with fewer than
    ``width`` words has one shingle. Rows with duplicate ids are linked like any others. Null ids sort
    last, so a component's id is null only if all its ids are null.
    """
    return _link_documents(docs, width, threshold, workload).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    workload: WorkloadConfig = WorkloadConfig(),
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each ``jaccard_join`` component unchanged.

    Ties on the id are broken by a hash of the text. Rows without words are always kept.
    """
    linked = _link_documents(docs, width, threshold, workload).where("n_links > 0")
    keep_flags = linked.groupBy(
        "row", (col("row") == col("component")).alias("stays")
    ).count()
    keep_flags = coalesce_and_materialize(
        keep_flags.where(~col("stays") | (col("count") > 1)).drop("count")
    )
    flagged_docs = join_document_attributes(docs, row_key(), keep_flags)
    deduped = flagged_docs.where(col("stays").isNull())
    if not keep_flags.where("stays").isEmpty():
        representatives = top_per_group(
            flagged_docs.where("stays"), ["row"], [to_json("doc")], 1
        )
        deduped = deduped.unionByName(representatives.select(deduped.columns))
    return deduped.select("doc.*")
