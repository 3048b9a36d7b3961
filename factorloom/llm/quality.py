"""Assess text quality by tokenizer fertility: how many tokens public vocabularies need to encode a text.

Compared with prose, low-quality text needs more tokens per character, uses byte fallback more often, or
repeats a few tokens. Typical values depend on the language, so the accepted ranges (bands) are computed per
language, or per script when the language is unknown. They are derived from exact quartiles over all documents.
"""

from __future__ import annotations

import math
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    greatest,
    lit,
    percentile,
    size,
    struct,
    when,
)
from sentencepiece import SentencePieceProcessor

from factorloom.llm.documents import to_struct_array, text_column
from factorloom.llm.pieces import BoundedCache, read_vocabulary
from factorloom.llm.ragged import RaggedArray, hash_integers
from factorloom.llm.token_counts import MergeTable
from factorloom.llm.words import to_python_list, split_words, window_hashes
from factorloom.operators.skew import broadcast_if_small, join_skew_aware
from factorloom.session import materialize

SYMBOLS = b"#*$%&|<>"
# Unicode scripts that get their own bands, ordered roughly by text volume.
SCRIPTS = "Latin Han Cyrillic Arabic Hiragana Katakana Hangul Devanagari Greek Hebrew Thai Bengali Tamil".split()
# Entropy is normalized by that of all-distinct tokens, capped at this count because prose gains little beyond it.
ENTROPY_TOKENS = 256
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Band:
    """A metric's quality ``aspect`` and its minimum spread on each side; None leaves that side unbounded."""

    aspect: str
    below: float | None
    above: float | None


BANDS = {
    "chars_per_piece": Band("fertility", below=0.08, above=0.4),
    "chars_per_token": Band("fertility", below=0.08, above=0.4),
    "fallback_share": Band("fallback", below=None, above=0.02),
    "relative_entropy": Band("entropy", below=0.04, above=None),
}


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    """Count the words in each text that belong to a word trigram repeated within that text."""
    trigrams, is_complete = window_hashes(
        words.with_values(hash_integers(words.owners() << 32 | words.values)), 3
    )
    sorted_hashes = np.sort(trigrams.values[is_complete])
    repeated = pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    starts = np.flatnonzero(
        is_complete & pc.is_in(trigrams.values, repeated).to_numpy(zero_copy_only=False)
    )
    is_covered = np.zeros(len(words.values), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return words.with_values(is_covered).reduced()


def _dominant_scripts(
    distinct_words: pa.StringArray, words: RaggedArray, word_lengths: np.ndarray
) -> pa.StringArray:
    """Return the script with the most characters in each text, classifying each word by its first letter."""
    script_ids = np.full(len(distinct_words), len(SCRIPTS) + 1)
    unassigned = np.arange(len(distinct_words))
    for script_id, script in enumerate([*SCRIPTS, "L"]):
        matches = pc.match_substring_regex(
            distinct_words.take(unassigned), rf"^\PL*\p{{{script}}}"
        )
        matches = matches.to_numpy(zero_copy_only=False)
        script_ids[unassigned[matches]], unassigned = script_id, unassigned[~matches]
    shape = len(words.lengths), len(SCRIPTS) + 2
    flat_indices = words.owners() * shape[1] + script_ids[words.values]
    char_counts = np.bincount(
        flat_indices, word_lengths[words.values], shape[0] * shape[1]
    ).reshape(shape)
    dominant_ids = np.where(
        char_counts[:, :-1].any(axis=1),
        char_counts[:, :-1].argmax(axis=1),
        shape[1] - 1,
    )
    return pa.array([*SCRIPTS, "Other", "None"]).take(dominant_ids)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> pa.DoubleArray:
    return pa.array(
        numerator / np.where(denominator > 0, denominator, 1), mask=denominator <= 0
    )


class _QualityMetricsCalculator:
    """Computes metrics for blocks of texts. Both tokenizers encode each word separately, with a leading space."""

    def __init__(self, piece_model: bytes, merges: MergeTable):
        self._pieces = SentencePieceProcessor(model_proto=piece_model)
        self._merges = merges
        self._is_fallback = np.array(
            self._pieces.is_byte(list(range(self._pieces.vocab_size())))
        )
        self._memo = BoundedCache(self._encode)

    def _encode(self, words: list[str]) -> list[bytes]:
        """Encode each word as its SentencePiece IDs followed by its negated byte-level token count."""
        n_tokens = self._merges.count_pieces([f" {word}" for word in words])
        return [
            array("i", [*ids, -n]).tobytes()
            for ids, n in zip(self._pieces.encode(words, num_threads=1), n_tokens)
        ]

    def __call__(self, texts: pa.StringArray) -> pa.StructArray:
        distinct_words, words = split_words(texts)
        word_lengths = pc.utf8_length(distinct_words).to_numpy()
        word_bytes = RaggedArray.from_bytes(distinct_words)
        symbol_counts = word_bytes.with_values(
            np.isin(np.arange(256), list(SYMBOLS))[word_bytes.values]
        ).reduced()
        word_chars = words.with_values(word_lengths[words.values]).reduced()

        encoded = words.expanded(
            pa.array(self._memo(to_python_list(distinct_words)), pa.binary()), np.int32
        )
        entries, counts = encoded.tallied()
        ids = entries.values
        is_piece = entries.values >= 0
        n_tokens = entries.with_values(-ids * counts * ~is_piece).reduced()
        n_pieces = entries.with_values(counts * is_piece).reduced()
        n_fallback = entries.with_values(
            counts * is_piece * self._is_fallback[ids * is_piece]
        ).reduced()
        surprisal = np.log2(np.maximum(n_pieces, 1)[entries.owners()] / counts)
        total_bits = entries.with_values(counts * is_piece * surprisal).reduced()
        return to_struct_array(
            n_words=words.lengths,
            word_chars=word_chars,
            n_symbols=words.with_values(symbol_counts[words.values]).reduced(),
            n_dup_lines=np.fromiter(
                map(_count_repeated_lines, to_python_list(texts.view(pa.binary()))),
                np.int64,
            ),
            n_repeat_words=_count_repeated_words(words),
            script=_dominant_scripts(distinct_words, words, word_lengths),
            entropy=_safe_ratio(total_bits, n_pieces),
            chars_per_piece=_safe_ratio(word_chars, n_pieces),
            chars_per_token=_safe_ratio(word_chars, n_tokens),
            fallback_share=_safe_ratio(n_fallback, n_pieces),
            relative_entropy=_safe_ratio(
                total_bits, n_pieces * np.log2(n_pieces.clip(2, ENTROPY_TOKENS))
            ),
        )


def measure_quality(
    docs: DataFrame,
    piece_model: str = "piece_bpe_32k.model",
    byte_model: str = "byte_bpe_50k.json",
    folder: str | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return ``doc_id``, ``group`` and quality metrics for each full text; other columns are dropped.

    Words are delimited by ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words in a
    repeated trigram). ``base_failed`` flags texts with too few words or too many repeated words.

    The SentencePiece ``piece_model`` gives ``chars_per_piece``, ``fallback_share``, ``entropy`` in bits and
    ``relative_entropy``; the ``byte_model`` gives ``chars_per_token``. ``group`` is ``lang``, or the dominant
    ``script`` if that column is missing or null. A text that is null or has no words gets zero counts and
    null ratios. Rows are processed independently, regardless of their IDs.
    """
    model_proto = read_vocabulary(piece_model, folder)
    merges = MergeTable.load(byte_model, folder)
    fields = [f"{name} long" for name in COUNT_COLUMNS] + [
        "script string",
        "entropy double",
    ]
    fields += [f"{name} double" for name in BANDS]
    metrics_col = text_column(
        lambda: _QualityMetricsCalculator(model_proto, merges), ", ".join(fields)
    )
    lang = (col("lang") if "lang" in docs.columns else lit(None)).cast("string")
    metrics = docs.select("doc_id", lang.alias("group"), metrics_col.alias("measures"))
    metrics = metrics.select(
        "doc_id", coalesce("group", "measures.script").alias("group"), "measures.*"
    )
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < min_words) | is_repetitive
    )


def fertility_bands(metrics: DataFrame) -> DataFrame:
    """Compute the ``median`` and the spreads ``below`` and ``above`` it, per ``group`` and metric in ``BANDS``.

    Only documents that pass the base rules are included. A spread is the larger of the interquartile range and
    the metric's minimum spread, so that a small or low-variance group does not reject typical documents.
    """
    # Rounding keeps the histogram behind the exact quartiles small; tasks build it before the shuffle.
    quartiles = [
        percentile(F.round(name, 2), [0.25, 0.5, 0.75]).alias(name) for name in BANDS
    ]
    group_quartiles = (
        metrics.where(~col("base_failed")).groupBy("group").agg(*quartiles)
    )

    def build_band_column(name, band):
        q1, median, q3 = (col(name)[i] for i in range(3))
        min_spreads = {"below": band.below, "above": band.above}
        spreads = [
            greatest(q3 - q1, lit(spread or math.inf)).alias(side)
            for side, spread in min_spreads.items()
        ]
        return struct(median.alias("median"), *spreads).alias(name)

    return group_quartiles.select(
        "group", *[build_band_column(name, band) for name, band in BANDS.items()]
    )


def _outlier_aspects(n_spreads: float) -> Column:
    def is_outlier(name):
        band = col("bands")[name]
        return ~(col(name) - band["median"]).between(
            -n_spreads * band["below"], n_spreads * band["above"]
        )

    aspects = F.array(
        *[when(is_outlier(name), band.aspect) for name, band in BANDS.items()]
    )
    return array_distinct(array_compact(aspects))


def judge_quality(
    metrics: DataFrame,
    bands: DataFrame | None = None,
    inner: float = 1,
    outer: float = 6,
) -> DataFrame:
    """Add ``rejected_for``, the failed aspects, and ``kept``, true if no aspect or base rule failed.

    An aspect fails if it is more than ``outer`` spreads from its group's median, or if it and another aspect
    are both more than ``inner`` spreads away. ``metrics`` is the output of ``measure_quality``. ``bands``
    defaults to ``fertility_bands(metrics)``; pass bands from a trusted corpus if the input is mostly low quality.
    Band limits are inclusive, and a group without bands is checked against the base rules only.
    """
    if bands is None:
        metrics = materialize(metrics)
        bands = materialize(fertility_bands(metrics))
    band_lookup = broadcast_if_small(
        bands.select("group", struct(*BANDS).alias("bands"))
    )
    inner_outliers = _outlier_aspects(inner)
    reasons = when(size(inner_outliers) > 1, inner_outliers).otherwise(
        _outlier_aspects(outer)
    )
    flagged = (
        join_skew_aware(metrics, band_lookup, ["group"], "left")
        .withColumn("rejected_for", reasons)
        .drop("bands")
    )
    return flagged.withColumn("kept", ~col("base_failed") & (size("rejected_for") == 0))
