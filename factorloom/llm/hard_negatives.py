"""Mine triplets for contrastive training: an anchor, a positive, and a hard negative that scores nearly as high.

A negative that scores far below the positive gives no training signal, and one that scores about as high is
probably mislabelled, so negatives are taken from a score band between the two. Scores are inner products of
quantised vectors, which makes them exact. Anchor blocks are paired with candidate blocks in tiles of bounded size,
where ``segment_bounds`` prunes the pairs. Only each tile's top-k results are shuffled downstream, and blocks are
hash-partitioned by id, so no label or vector becomes a hot key. When searching for positives, a candidate is sent
only to the blocks that may contain anchors with its label.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from factorloom.llm.ragged import RaggedArray
from factorloom.llm.segment_bounds import (
    HIGHEST,
    LOWEST,
    SEGMENT_LENGTH,
    SegmentedVectors,
    top_k_per_band,
)
from factorloom.operators.blocks import CogroupedTables
from factorloom.operators.skew import top_per_group
from factorloom.session import block_rows, materialize

ANCHOR_KEY = ("anchor_id", "content")
ANCHOR_BATCH_SIZE = 128
# Approximate maximum vector components per block, and minimum rows per block when splitting for parallelism.
BLOCK_COMPONENTS, LEAST_BLOCK = 2**22, 512
# Labels are hashed into this many buckets for counting, regardless of their cardinality.
LABEL_BUCKETS = 1024


@dataclass(frozen=True)
class Mining:
    """Numbers of positives and negatives to mine, and the negatives' score band as percentages of the positive's score.

    A component ``x`` is quantised to ``floor(scale * x)``.
    """

    n_positives: int = 5
    n_negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: float = 256

    def __post_init__(self):
        if min(self.n_positives, self.n_negatives, self.scale) <= 0:
            raise ValueError(
                "The numbers of positives and negatives, and the scale, must be above 0"
            )
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError(
                "The band must lie from 0 to 100 percent, its low end first"
            )


def _pad_to_matrix(lists: pa.ChunkedArray, width: int, fill_value) -> np.ndarray:
    """Pad variable-length lists into the rows of a matrix. Null elements become NaN."""
    lists = lists.combine_chunks()
    matrix = np.full((len(lists), width), fill_value)
    has_value = np.arange(width) < lists.value_lengths().to_numpy()[:, None]
    matrix[has_value] = lists.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _quantise_vectors(
    rows: pa.Table, width: int, scale: float
) -> tuple[SegmentedVectors, np.ndarray]:
    """Return the quantised embeddings and a validity mask. Invalid vectors are zeroed."""
    with np.errstate(over="ignore", invalid="ignore"):
        vectors = np.floor(scale * _pad_to_matrix(rows["embedding"], width, 0.0))
        is_valid = np.einsum("ij,ij->i", vectors, vectors) < HIGHEST / 2
    vectors[~is_valid] = 0
    return SegmentedVectors.of(vectors), is_valid


def _search_tile(
    anchors: pa.Table, candidates: pa.Table, same_label: bool, k: int, scale: float
) -> dict:
    # Sort anchors by label so that each batch can skip most candidates when searching for positives.
    anchors, candidates = anchors.sort_by("label"), candidates.sort_by("vec_id")
    max_dim = max(
        RaggedArray.from_lists(table["embedding"]).lengths.max()
        for table in (anchors, candidates)
    )
    width = SEGMENT_LENGTH * max(1, math.ceil(max_dim / SEGMENT_LENGTH))
    (queries, query_valid), (items, item_valid) = (
        _quantise_vectors(table, width, scale) for table in (anchors, candidates)
    )
    labels = (
        pa.concat_arrays([*anchors["label"].chunks, *candidates["label"].chunks])
        .dictionary_encode()
        .indices.to_numpy()
    )
    anchor_labels, labels = np.split(labels, [anchors.num_rows])
    anchor_ids = anchors["anchor_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    n_bands = RaggedArray.from_lists(anchors["low"]).lengths.max()
    low = _pad_to_matrix(anchors["low"], n_bands, HIGHEST)
    high = _pad_to_matrix(anchors["high"], n_bands, LOWEST)
    matches = []

    for batch in np.array_split(
        np.arange(anchors.num_rows), math.ceil(anchors.num_rows / ANCHOR_BATCH_SIZE)
    ):
        labels_match = anchor_labels[batch, None] == labels
        eligible = (
            (
                labels_match & (anchor_ids[batch, None] != ids)
                if same_label
                else ~labels_match
            )
            & query_valid[batch, None]
            & item_valid
        )
        query_idx, *top_k = top_k_per_band(
            queries.take(batch), items, eligible, low[batch], high[batch], k
        )
        matches.append((batch[query_idx], *top_k))
    anchor_idx, band, item_idx, score = np.hstack(matches)
    return {name: anchors[name].take(anchor_idx) for name in ANCHOR_KEY} | {
        "band": band,
        "vec_id": ids[item_idx],
        "score": score,
    }


def _label_bucket() -> Column:
    return pmod(F.hash("label"), lit(LABEL_BUCKETS))


@dataclass(frozen=True)
class Tiling:
    """Partitioning of anchors and candidate ``rows`` into tiles, based on ``n_anchors`` and ``n_rows`` per label bucket."""

    rows: DataFrame
    n_anchors: np.ndarray
    n_rows: np.ndarray
    anchor_block: int
    row_block: int
    scale: float

    @classmethod
    def of(cls, rows: DataFrame, scale: float) -> Tiling:
        spark = rows.sparkSession
        bucket_stats = np.zeros((LABEL_BUCKETS, 3), np.int64)
        aggregations = count_if("is_anchor"), count("*"), F.max(size("embedding"))
        for bucket, *stats in (
            rows.groupBy(_label_bucket()).agg(*aggregations).collect()
        ):
            bucket_stats[bucket] = stats
        n_anchors, n_rows, max_dims = bucket_stats.T
        block_size = min(
            block_rows(spark), math.ceil(BLOCK_COMPONENTS / max_dims.max(initial=1))
        )
        rows_per_core = max(
            LEAST_BLOCK, math.ceil(n_rows.sum() / spark.sparkContext.defaultParallelism)
        )
        return cls(
            rows.drop("is_anchor"),
            n_anchors,
            n_rows,
            block_size,
            min(block_size, rows_per_core),
            scale,
        )

    def _families(self, same_label: bool) -> list[list[int]]:
        """Group consecutive label buckets that are searched together.

        With ``same_label``, each group takes enough buckets to fill one anchor block. Otherwise there is one group.
        """
        bucket_groups, anchors_in_group = [[]], 0
        for bucket, n_anchors in enumerate(self.n_anchors):
            if (
                same_label
                and anchors_in_group
                and anchors_in_group + n_anchors > self.anchor_block
            ):
                bucket_groups = [*bucket_groups, []]
                anchors_in_group = 0
            bucket_groups[-1].append(bucket)
            anchors_in_group += n_anchors
        return bucket_groups

    def tiled(
        self, anchors: DataFrame, same_label: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Replicate anchors and candidates once for each ``tile`` they belong to.

        A bucket group has one tile per pair of anchor block and candidate block.
        """
        grids, n_tiles = [], 0
        for bucket_group in self._families(same_label):
            height = max(
                1, math.ceil(self.n_anchors[bucket_group].sum() / self.anchor_block)
            )
            width = max(1, math.ceil(self.n_rows[bucket_group].sum() / self.row_block))
            grids += [(n_tiles, height, width)] * len(bucket_group)
            n_tiles += height * width
        offset, height, width = (
            expr(f"array{by_bucket}")[_label_bucket()].cast("long")
            for by_bucket in zip(*grids)
        )
        row_start = offset + pmod(xxhash64("anchor_id"), height) * width
        column_start = offset + pmod(xxhash64("vec_id"), width)
        anchor_tiles = sequence(row_start, row_start + width - 1)
        candidate_tiles = sequence(
            column_start, column_start + (height - 1) * width, width
        )
        return anchors.withColumn("tile", explode(anchor_tiles)), self.rows.withColumn(
            "tile", explode(candidate_tiles)
        )

    def best(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return the top ``k`` candidates, with their ``rank``, per anchor and score ``band`` (``low`` to ``high``)."""
        (tiled_anchors, tiled_candidates), scale = (
            self.tiled(anchors, same_label),
            self.scale,
        )
        matches = (
            CogroupedTables(tiled_anchors, tiled_candidates, ["tile"])
            .in_turn()
            .apply(
                lambda left, right: _search_tile(left, right, same_label, k, scale),
                "anchor_id long, content long, band int, vec_id long, score long",
            )
        )
        return top_per_group(
            matches.drop("tile"), [*ANCHOR_KEY, "band"], [desc("score"), "vec_id"], k
        )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: Mining = Mining()
) -> DataFrame:
    """Mine triplets from rows of ``vec_id``, ``label`` and ``embedding`` for the anchors selected by ``is_anchor``.

    Candidates are ranked by descending score against the anchor, then by ascending id. Positives are the top rows
    with the anchor's label and a different id. Each positive's negatives are the top rows with other labels within
    its score band (inclusive), so a positive that scores below zero has none. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``; other columns are dropped.
    The search is exact.

    A row is excluded if its id, label or vector is null, if a component is null or non-finite, or if its scores
    could overflow 64 bits. Shorter vectors are zero-padded. Duplicate rows count separately as positives or
    negatives, but are deduplicated as anchors. The input is scanned four times. Empty input yields no triplets.
    """
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    rows = vectors.select(
        col("vec_id").cast("long"), "label", embedding, is_anchor.alias("is_anchor")
    )
    rows = rows.dropna(subset=["vec_id", "label", "embedding"])
    tiling = Tiling.of(rows, config.scale)
    key_exprs = "vec_id as anchor_id", "xxhash64(label, embedding) as content"
    keyed_anchors = rows.where("is_anchor").selectExpr(*key_exprs, "label", "embedding")
    anchors = materialize(
        top_per_group(keyed_anchors, ANCHOR_KEY, ANCHOR_KEY, 1).drop("rank")
    )

    unbounded_band = {"low": lit([LOWEST]), "high": lit([HIGHEST])}
    positive_matches = tiling.best(
        anchors.withColumns(unbounded_band), True, config.n_positives
    )
    positives_agg = sort_array(collect_list(struct("rank", "vec_id", "score"))).alias(
        "positives"
    )
    positives = materialize(positive_matches.groupBy(*ANCHOR_KEY).agg(positives_agg))

    def compute_bounds(rounding: str, percent: int) -> Column:
        return expr(
            f"transform(positives, p -> bigint({rounding}(cast(p.score as decimal(20)) * {percent} / 100)))"
        )

    bands = {
        "low": compute_bounds("ceil", config.low_percent),
        "high": compute_bounds("floor", config.high_percent),
    }
    anchors_with_bands = (
        anchors.join(positives, list(ANCHOR_KEY)).withColumns(bands).drop("positives")
    )
    return (
        tiling.best(anchors_with_bands, False, config.n_negatives)
        .join(positives, list(ANCHOR_KEY))
        .selectExpr(
            "anchor_id",
            "positives[band].vec_id as positive_id",
            "rank",
            "vec_id as negative_id",
            "positives[band].score as positive_score",
            "score as negative_score",
        )
    )
