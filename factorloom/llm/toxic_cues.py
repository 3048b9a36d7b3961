"""Find cues (words and stems associated with toxic documents) to seed token-level toxicity tags."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    least,
    log,
    octet_length,
    posexplode,
    when,
)

from factorloom.llm.documents import (
    coalesce_and_materialize,
    coalesce_partitions,
    map_text_blocks,
)
from factorloom.llm.token_features import BLOCK_BYTES, Tokens

# A cue's support is capped at this many contexts per toxic document, however often the cue occurs.
CONTEXTS_PER_DOCUMENT = 2


def is_known_hash(hashes: np.ndarray, known_hashes: pa.Array) -> np.ndarray:
    return pc.is_in(hashes.view(np.int64), known_hashes).to_numpy(zero_copy_only=False)


def _count_cue_documents(labelled_df: DataFrame) -> DataFrame:
    """Compute the document frequency of each word and stem, overall and among toxic documents."""

    def count_documents(blocks):
        for block in blocks:
            tokens = Tokens(block["text"])
            labels = block["toxic"].to_numpy()
            for hashes in tokens.forms():
                doc_cues, _ = tokens.by_text(hashes.view(np.int64)).tallied()
                cues, n_documents = np.unique(doc_cues.values, return_counts=True)
                toxic_indices = np.searchsorted(
                    cues, doc_cues.values[labels[doc_cues.owners()] == 1]
                )
                yield {
                    "cue": cues,
                    "n_documents": n_documents,
                    "n_toxic": np.bincount(toxic_indices, minlength=len(cues)),
                }

    counts_df = map_text_blocks(
        labelled_df,
        ["toxic"],
        count_documents,
        "cue long, n_documents long, n_toxic long",
    )
    return counts_df.groupBy("cue").agg(
        *[F.sum(name).alias(name) for name in ("n_documents", "n_toxic")]
    )


def _count_cue_contexts(toxic_df: DataFrame, cues: pa.Array) -> DataFrame:
    """Count the distinct (previous word, next word) contexts of each cue.

    Contexts that share the most frequent word on either side count as one, so near-duplicate texts count only once.
    """

    def extract_contexts(blocks):
        for block in blocks:
            tokens = Tokens(block["text"])
            prev_words, next_words = (
                words.view(np.int64) for words in tokens.neighbours()
            )
            for hashes in tokens.forms():
                is_cue = is_known_hash(hashes, cues)
                yield {
                    "cue": hashes[is_cue].view(np.int64),
                    "before": prev_words[is_cue],
                    "after": next_words[is_cue],
                }

    contexts_df = map_text_blocks(
        toxic_df, [], extract_contexts, "cue long, before long, after long", BLOCK_BYTES
    )
    contexts_df = coalesce_partitions(contexts_df.distinct())
    neighbours_df = contexts_df.select(
        "cue", posexplode(array("before", "after")).alias("side", "word")
    )
    max_prev_count, max_next_count = (
        F.max(when(col("side") == side, col("count"))) for side in (0, 1)
    )
    n_contexts = F.sum("count") / 2 - (max_prev_count - 1) - (max_next_count - 1)
    by_cue = coalesce_partitions(
        neighbours_df.groupBy(neighbours_df.columns).count()
    ).groupBy("cue")
    return coalesce_partitions(by_cue.agg(n_contexts.alias("n_surroundings")))


def find_toxic_cues(labelled_df: DataFrame, min_odds_ratio: float) -> pa.Array:
    """Return hashes of words and stems whose documents have at least ``min_odds_ratio`` times the base toxicity odds.

    A cue must also occur in more distinct contexts than chance or duplicates of one document would explain.
    ``labelled_df`` is a bounded sample with ``text`` and ``toxic`` columns.
    """
    n_labelled, n_toxic, n_bytes = labelled_df.agg(
        count("*"), F.sum("toxic"), F.sum(octet_length("text"))
    ).first()
    if not (n_bytes and 0 < n_toxic < n_labelled):
        return pa.array([], pa.int64())
    base_rate = n_toxic / n_labelled
    # Correct the log-likelihood ratio (LLR) threshold for multiple testing: text has about one
    # recurring word per 100 bytes, and any of them could appear significant by chance.
    min_llr = math.log(1 + n_bytes / 100)

    def filter_significant(cues_df, support):
        n_clean = col("n_documents") - col("n_toxic")
        toxic_rate = support / (support + n_clean)
        llr = support * log(toxic_rate / base_rate)
        llr += when(
            n_clean > 0, n_clean * log((1 - toxic_rate) / (1 - base_rate))
        ).otherwise(0)
        return cues_df.withColumn("surprise", llr).where(col("surprise") >= min_llr)

    max_support = CONTEXTS_PER_DOCUMENT * col("n_toxic")
    min_toxic_rate = (
        min_odds_ratio * base_rate / (min_odds_ratio * base_rate + 1 - base_rate)
    )
    high_odds_df = _count_cue_documents(labelled_df).where(
        col("n_toxic") >= min_toxic_rate * col("n_documents")
    )
    candidates_df = coalesce_and_materialize(
        filter_significant(high_odds_df, max_support)
    )
    context_counts_df = _count_cue_contexts(
        labelled_df.where("toxic = 1"), candidates_df.toArrow()["cue"].combine_chunks()
    )
    confirmed_df = filter_significant(
        context_counts_df.join(candidates_df, "cue"),
        least(max_support, "n_surroundings"),
    )
    return (
        coalesce_partitions(confirmed_df.select("cue"))
        .toArrow()["cue"]
        .combine_chunks()
    )
