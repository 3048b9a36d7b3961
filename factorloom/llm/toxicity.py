"""Tag toxic spans with a linear-chain conditional random field (CRF), and score documents by its marginals.

The CRF is trained on token-level labels. When only noisy document-level labels are available,
``spans_from_labels`` infers the token tags. It seeds them with ``find_toxic_cues``, then alternates between
fitting the CRF and re-estimating each tag from its marginal given the document label. Training uses bounded
samples of the labelled rows. Scoring reads each text in full and needs no shuffle.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    size,
    struct,
    xxhash64,
)

from factorloom.llm import crf
from factorloom.llm.documents import (
    coalesce_and_materialize,
    map_text_blocks,
    to_struct_array,
    text_column,
)
from factorloom.llm.ragged import RaggedArray, lengths_to_offsets, hash_integers
from factorloom.llm.token_features import (
    BLOCK_BYTES,
    SPANS_SCHEMA,
    TEMPLATE_STRENGTHS,
    Tokens,
)
from factorloom.llm.toxic_cues import is_known_hash, find_toxic_cues
from factorloom.session import materialize

# Number of leading hash bits that select a bucket. A feature lookup scans from the start of its bucket.
SLOT_BITS = 20
# Ordinary text yields far more than one distinct window of WINDOW_TOKENS tokens per WINDOW_BYTES bytes.
WINDOW_TOKENS, WINDOW_BYTES = 8, 300
MAX_WINDOWS = 12_000
MAX_SAMPLE_TASKS = 256
PENALTY = 0.03
# Marginals below this are not accumulated; otherwise length alone would make a clean document score as toxic.
NOISE_FLOOR = 0.2
DISCOUNT_PRIOR = 2

# Returns two masks over a block's tokens: those tagged toxic, and those to prioritise in training.
Tagger = Callable[[Tokens, pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def _sample_training_windows(
    df: DataFrame, extra_cols: Sequence[Column | str], tagger: Tagger, n_windows: int
) -> pa.Table:
    """Sample the distinct token windows with the lowest hashes, each with its row's fold (``half``).

    Up to half of ``n_windows`` contain a toxic or priority token.
    """
    limit = n_windows // 2
    n_bytes = df.agg(F.sum(octet_length("text"))).first()[0] or 1
    unmarked_sample_rate = limit * WINDOW_BYTES / n_bytes

    def extract_windows(blocks):
        for block in blocks:
            tokens = Tokens(block["text"])
            (tags, is_priority), text_indices = (
                tagger(tokens, block),
                tokens.by_text(tokens.words).owners(),
            )
            positions = (
                np.arange(len(tags)) - tokens.bounds[text_indices]
            ) % WINDOW_TOKENS
            windows = RaggedArray(
                tags, np.append(np.flatnonzero(positions == 0), len(tags))
            )
            sample_keys = (
                windows.with_values(
                    hash_integers(
                        tokens.words + (2 * positions + tags).astype(np.uint64)
                    )
                ).reduced()
                / 2**64
            )
            is_marked = windows.with_values(tags | is_priority).reduced() > 0
            is_candidate = is_marked | (sample_keys < unmarked_sample_rate)
            columns = np.column_stack([*tokens.features().view(np.int64), tags])[
                np.repeat(is_candidate, windows.lengths)
            ]
            cells = RaggedArray(
                columns.ravel(),
                columns.shape[1] * lengths_to_offsets(windows.lengths[is_candidate]),
            ).to_lists()
            folds = block["half"].take(text_indices[positions == 0][is_candidate])
            yield {
                "is_marked": is_marked[is_candidate],
                "lot": sample_keys[is_candidate],
                "half": folds,
                "cells": cells,
            }

    windows_df = map_text_blocks(
        df,
        extra_cols,
        extract_windows,
        "is_marked boolean, lot double, half int, cells array<long>",
        BLOCK_BYTES,
    )
    distinct_df = windows_df.groupBy("is_marked", "lot").agg(
        F.min(struct("half", "cells")).alias("first")
    )
    distinct_df = coalesce_and_materialize(
        distinct_df.select("is_marked", "lot", "first.*")
    )
    marked_df, unmarked_df = (
        distinct_df.where(col("is_marked") == flag).orderBy("lot").limit(limit)
        for flag in (True, False)
    )
    return marked_df.union(unmarked_df).toArrow().sort_by("lot")


class FeatureIndex:
    """Map hashes to their indices in the ascending ``known_hashes``. Unknown hashes map to ``len(known_hashes)``."""

    def __init__(self, known_hashes: np.ndarray):
        self._known = np.append(known_hashes, np.uint64(2**64 - 1))
        buckets = (known_hashes >> (64 - SLOT_BITS)).view(np.int64)
        self._firsts = lengths_to_offsets(
            np.bincount(buckets, minlength=2**SLOT_BITS)
        ).astype(np.int32)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        indices = self._firsts.take((hashes >> (64 - SLOT_BITS)).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._known.take(indices) < hashes)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._known[indices[pending]] < hashes[pending]]
        return np.where(
            self._known.take(indices) == hashes, indices, len(self._known) - 1
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained CRF: the feature hashes seen in training, in ascending order, and their corresponding weights.

    Hashes keep all 64 bits, because collisions between shorter ones would give benign words the weights of toxic ones.
    Toxic tokens tend to co-occur, so each candidate token counts as only the fraction ``discount`` of an independent one.
    """

    features: np.ndarray
    weights: crf.Weights
    discount: float = 1.0

    @classmethod
    def fit(
        cls,
        annotated_df: DataFrame,
        max_windows: int = MAX_WINDOWS,
        penalty: float = PENALTY,
    ) -> ToxicityModel:
        """Train on ``text`` and its toxic ``spans`` (character offsets ``start`` and ``end``).

        At most ``max_windows`` distinct eight-token windows are sampled by hash from the full texts. Up to half
        of them overlap a toxic span or a hard negative from the optional ``lookalikes`` column, which has the
        same type. Null means no spans. If no token is toxic, the model classifies every text as clean.
        The metadata of ``spans`` may specify a ``discount``.
        """
        lookalikes = (
            col("lookalikes") if "lookalikes" in annotated_df.columns else lit(None)
        )
        extra_cols = [
            col("spans").cast(SPANS_SCHEMA),
            lookalikes.cast(SPANS_SCHEMA).alias("lookalikes"),
            lit(0).alias("half"),
        ]

        def tag_from_spans(tokens, block):
            return tokens.inside(block["spans"]), tokens.inside(block["lookalikes"])

        windows = _sample_training_windows(
            annotated_df, extra_cols, tag_from_spans, max_windows
        )
        return cls.from_windows(
            windows, penalty, annotated_df.schema["spans"].metadata.get("discount", 1.0)
        )

    @classmethod
    def from_windows(
        cls, windows: pa.Table, penalty: float, discount: float = 1.0
    ) -> ToxicityModel:
        cells = RaggedArray.from_lists(windows["cells"])
        *features, tags = cells.values.reshape(-1, len(TEMPLATE_STRENGTHS) + 1).T
        if not tags.any():
            return cls(
                np.empty(0, np.uint64), crf.Weights(np.empty(0), -crf.MAX_LOG_ODDS, 0.0)
            )
        feature_hashes, feature_ids = np.unique(
            np.stack(features).view(np.uint64), return_inverse=True
        )
        sequences = RaggedArray(tags, cells.bounds // (len(TEMPLATE_STRENGTHS) + 1))
        return cls(
            feature_hashes,
            crf.fit(
                feature_ids.reshape(len(TEMPLATE_STRENGTHS), -1),
                TEMPLATE_STRENGTHS,
                sequences,
                penalty,
            ),
            discount,
        )

    @cached_property
    def _lookup(self) -> tuple[FeatureIndex, crf.Weights]:
        padded = np.append(self.weights.features, 0).astype(np.float32)
        return FeatureIndex(self.features), self.weights._replace(features=padded)

    def marginals(self, tokens: Tokens) -> RaggedArray:
        """Return the marginal probability that each token is toxic, grouped by text."""
        feature_index, weights = self._lookup
        emissions = tokens.by_text(
            weights.evidence(map(feature_index, tokens.features()), TEMPLATE_STRENGTHS)
        )
        return tokens.by_text(
            crf.forward_backward(emissions, weights.coupling).marginals()
        )


def _non_toxic_probability(marginals: RaggedArray) -> np.ndarray:
    """Return the probability that none of a text's candidate tokens (marginal >= ``NOISE_FLOOR``) is toxic.

    A text without candidates falls back to one minus its highest marginal.
    """
    candidates = marginals.where(marginals.values >= NOISE_FLOOR)
    p_clean = candidates.with_values(1 - candidates.values).reduced(np.multiply)
    return np.where(candidates.lengths > 0, p_clean, 1 - marginals.reduced(np.maximum))


class LabelModel(NamedTuple):
    """The CRF's ``discount`` and the labels' false negative (``missed``) and false positive (``accused``) rates."""

    discount: float
    missed: float
    accused: float

    @classmethod
    def fit(cls, p_clean: np.ndarray, labels: np.ndarray) -> LabelModel:
        """Find the MAP estimate by grid search. At equal likelihood, the prior favours false negatives over a discount."""
        surprisal = -np.log(p_clean.clip(1e-30)).round(1)
        (surprisal, labels), counts = np.unique(
            np.stack([surprisal, labels]), axis=1, return_counts=True
        )
        error_rates = np.geomspace(0.001, 0.5, 16)
        grid = np.stack(
            np.meshgrid(np.geomspace(1, 0.1, 16), error_rates, error_rates)
        ).reshape(3, -1, 1)
        log_likelihoods = (
            np.log(sum(cls(*grid).explanations(np.exp(-surprisal), labels))) @ counts
        )
        return cls(
            *grid[
                :,
                (log_likelihoods + DISCOUNT_PRIOR * np.log(grid[0, :, 0])).argmax(),
                0,
            ].tolist()
        )

    def explanations(
        self, p_clean: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the joint probabilities P(label, toxic) and P(label, clean) for each text."""
        p_discounted = p_clean**self.discount
        return (1 - p_discounted) * np.abs(labels - self.missed), p_discounted * np.abs(
            1 - labels - self.accused
        )


def _refit_tagger(labelled_df: DataFrame, tagger: Tagger) -> tuple[Tagger, LabelModel]:
    """Fit CRFs to a tagger's output; return a tagger that conditions their marginals on the labels, and the label model.

    Uses two-fold cross-fitting: each fold is scored by the CRF trained on the other, which cannot have memorised its tags.
    """
    windows = _sample_training_windows(
        labelled_df, ["toxic", "half"], tagger, MAX_WINDOWS
    )
    train_sets = (windows.filter(windows["half"].to_numpy() != fold) for fold in (0, 1))
    models = [
        ToxicityModel.from_windows(train_set, PENALTY) for train_set in train_sets
    ]

    def predict_out_of_fold(tokens, block) -> RaggedArray:
        folds = np.repeat(block["half"].to_numpy(), np.diff(tokens.bounds))
        return tokens.by_text(
            np.choose(folds, [model.marginals(tokens).values for model in models])
        )

    def score_blocks(blocks):
        for block in blocks:
            yield {
                "all_clean": _non_toxic_probability(
                    predict_out_of_fold(Tokens(block["text"]), block)
                ),
                "toxic": block["toxic"],
            }

    scored_df = map_text_blocks(
        labelled_df,
        ["toxic", "half"],
        score_blocks,
        "all_clean double, toxic int",
        BLOCK_BYTES,
    )
    label_model = LabelModel.fit(
        *(column.to_numpy() for column in scored_df.toArrow().columns)
    )

    def tag_from_posterior(tokens, block):
        marginals = predict_out_of_fold(tokens, block)
        p_clean = _non_toxic_probability(marginals)
        joint_toxic, joint_clean = label_model.explanations(
            p_clean, block["toxic"].to_numpy()
        )
        # A toxic token implies a toxic text, so conditioning on the label scales both probabilities by the same factor.
        factor = np.repeat(
            joint_toxic / (joint_toxic + joint_clean) / (1 - p_clean).clip(1e-12),
            marginals.lengths,
        )
        # False-negative texts were untagged in training, so the CRF underestimates all toxic tokens by that rate.
        tags = marginals.values * factor > (1 - label_model.missed) / 2
        return tags, (marginals.values >= NOISE_FLOOR) | tagger(tokens, block)[1]

    return tag_from_posterior, label_model


def spans_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    min_odds_ratio: float = 5,
    n_passes: int = 1,
) -> DataFrame:
    """Return ``text`` and inferred toxic ``spans`` for the documents in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Samples at most ``max_documents`` labelled ids by hash. Tags are seeded from cues that meet ``min_odds_ratio`` and
    re-estimated ``n_passes`` times, so a document mislabelled as clean may get spans. Candidate tokens found to be
    benign are returned as ``lookalikes``. Labels with a null id or an invalid value are ignored, and conflicting labels
    resolve to toxic. Warns if there are toxic labels but no token is tagged toxic.
    """
    valid_df = labels.select("doc_id", col("toxic").try_cast("int")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    deduped_df = (
        valid_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
    )
    labelled_df = docs.select("doc_id", "text").join(
        broadcast(deduped_df.limit(max_documents)), "doc_id"
    )
    # The sample is scanned repeatedly, so repartition it to avoid running one task per corpus partition.
    labelled_df = labelled_df.repartition(
        min(docs.sparkSession.sparkContext.defaultParallelism, MAX_SAMPLE_TASKS)
    )
    labelled_df = materialize(
        labelled_df.selectExpr(
            "bigint(doc_id)", "text", "toxic", "pmod(hash(text), 2) as half"
        )
    )
    cues = find_toxic_cues(labelled_df, min_odds_ratio)

    def tag_from_cues(tokens, block):
        is_cue = np.any(
            [is_known_hash(hashes, cues) for hashes in tokens.forms()], axis=0
        )
        return (
            is_cue & np.repeat(block["toxic"].to_numpy() == 1, np.diff(tokens.bounds)),
            is_cue,
        )

    tagger, discount = tag_from_cues, 1.0
    for _ in range(n_passes if len(cues) else 0):
        tagger, (discount, *_) = _refit_tagger(labelled_df, tagger)

    def annotate_blocks(blocks):
        for block in blocks:
            tokens = Tokens(block["text"])
            tags, is_priority = tagger(tokens, block)
            span_columns = {
                "spans": tokens.spans(tags),
                "lookalikes": tokens.spans(is_priority & ~tags),
            }
            yield {
                name: block[name] for name in ("doc_id", "text", "toxic")
            } | span_columns

    schema = f"doc_id long, text string, toxic int, spans {SPANS_SCHEMA}, lookalikes {SPANS_SCHEMA}"
    annotated_df = materialize(
        map_text_blocks(
            labelled_df,
            ["doc_id", "toxic", "half"],
            annotate_blocks,
            schema,
            BLOCK_BYTES,
        )
    )
    if annotated_df.agg((F.max("toxic") == 1) & (F.max(size("spans")) == 0)).first()[0]:
        warnings.warn(
            "No token sets the toxic documents apart, so every text will pass as clean.",
            stacklevel=2,
        )
    return annotated_df.drop("toxic").withMetadata("spans", {"discount": discount})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``spans``, the character offsets of token runs with toxic probability above 0.5.

    The score is the probability that any candidate token is toxic, adjusted by the model's discount. Without
    candidates it uses the token with the highest marginal. A text that is null or has no tokens scores 0. Each row
    is scored independently of other rows and of its id. Existing ``score`` and ``spans`` columns are replaced.
    """

    def score_texts(texts):
        tokens = Tokens(texts)
        marginals = model.marginals(tokens)
        p_toxic = 1 - _non_toxic_probability(marginals) ** model.discount
        return to_struct_array(
            score=p_toxic.round(9), spans=tokens.spans(marginals.values > 0.5)
        )

    result_col = text_column(
        lambda: score_texts, f"score double, spans {SPANS_SCHEMA}", BLOCK_BYTES
    )
    return docs.withColumns(
        {"score": result_col["score"], "spans": result_col["spans"]}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    scored_df = score_toxicity(docs.select("text", struct("*").alias("doc")), model)
    return scored_df.where(col("score") < threshold).select("doc.*")
