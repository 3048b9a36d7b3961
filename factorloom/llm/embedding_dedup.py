"""Find near-duplicate embeddings with a forest of random-projection spill trees.

Each tree node splits its vectors at the median of their projections onto a random direction, so leaves stay
small even when the vectors cluster around a mean direction. Vectors near the split go to both children. Exact
cosine similarity is computed only within leaves, and linked vectors are merged into connected components. Splits
are fitted on a bounded sample, which also estimates the probability that a pair shares a leaf; trees are added
until the target recall is reached.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    exists,
    forall,
    lit,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from factorloom.functions.values import deterministic_uniform
from factorloom.llm.documents import row_key
from factorloom.llm.links import distinct_nodes, find_verified_links, with_links
from factorloom.llm.ragged import RaggedArray, lengths_to_offsets, hash_integers

MIN_DEPTH, MAX_DEPTH = 4, 48
MIN_TREES = 8
# Minimum samples for a node to fit its own split. Deeper nodes share their ancestor's sample.
SAMPLES_PER_NODE = 32
# Skip a split if it would push a pair's collision probability below this value. This bounds the number of trees.
MIN_COLLISION_PROBABILITY = 0.07
ROUTING_BATCH_SIZE = 2048
LEAVES_PER_BLOCK = 6
ROUNDING_MARGIN = 1e-9
NORMAL_SCORES = np.linspace(0, 8, 801)
NORMAL_TAILS = np.array([NormalDist().cdf(-score) for score in NORMAL_SCORES])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    # Scale by the largest component first so that squaring does not overflow or underflow.
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class CosineSimilarity:
    threshold: float

    def links(self, items: RaggedArray, left: slice, right: slice) -> np.ndarray:
        vectors = _l2_normalise(items.values.reshape(len(items.lengths), -1))
        return vectors[left] @ vectors[right].T >= self.threshold

    def centre(self, items: RaggedArray) -> np.ndarray:
        return np.median(
            _l2_normalise(items.values.reshape(len(items.lengths), -1)), axis=0
        ).astype(items.values.dtype)

    def is_central(self, item: Column, centre: Column) -> Column:
        def dot(left, right):
            products = zip_with(left, right, lambda x, y: x.cast("double") * y)
            return aggregate(products, lit(0.0), lambda total, product: total + product)

        squared_norm_product = dot(item, item) * dot(centre, centre)
        half_angle = math.acos(self.threshold) / 2
        is_near = dot(item, centre) >= (math.cos(half_angle) + ROUNDING_MARGIN) * sqrt(
            squared_norm_product
        )
        return squared_norm_product.between(1e-200, 1e200) & is_near


def _deduplicate_sample(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near-duplicates of earlier vectors. A dense cluster would otherwise attract the medians and be split."""
    sample_f32 = sample.astype(np.float32)
    duplicate_masks = []
    for start in range(0, len(sample), 512):
        is_near = (
            sample_f32[start : start + 512] @ sample_f32[: start + 512].T
            >= 2 * threshold - 1
        )
        duplicate_masks.append(np.tril(is_near, start - 1).any(axis=1))
    return sample[~np.concatenate(duplicate_masks)]


def _group_medians_and_deviations(
    values: np.ndarray, groups: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's median (infinite if it has fewer than two values) and the RMS deviation around it."""
    sorted_values = values[np.lexsort((values, groups))]
    sizes = np.bincount(groups, minlength=n_groups)
    mid = lengths_to_offsets(sizes)[:-1] + sizes // 2
    medians = np.where(
        sizes > 1,
        (
            sorted_values.take(mid - 1, mode="clip")
            + sorted_values.take(mid, mode="clip")
        )
        / 2,
        0,
    )
    deviations = np.sqrt(
        np.bincount(groups, (values - medians[groups]) ** 2, n_groups) / sizes.clip(1)
    )
    return np.where(sizes > 1, medians, np.inf), deviations


@dataclass(frozen=True)
class RandomProjectionTree:
    """A spill tree. Each of the ``levels`` holds a random direction, and a split point and spill margin per node group."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    sampled_depth: int

    def _group(self, nodes: np.ndarray, depth: int) -> np.ndarray:
        return nodes >> max(0, depth - self.sampled_depth)

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        target_leaf_fraction: float,
        distance: float,
        spill: float,
        rng: np.random.Generator,
    ) -> tuple[RandomProjectionTree, np.ndarray]:
        """Fit a tree, splitting until a vector's leaf holds about ``target_leaf_fraction`` of all vectors.

        Also returns each sampled vector's probability of sharing a leaf with a neighbour at ``distance``.
        """
        tree = cls([], max(1, len(sample) // SAMPLES_PER_NODE).bit_length() - 1)
        n = len(sample)
        nodes = np.zeros(n, np.int64)
        collision_prob = np.ones(n)
        n_groups = 2**tree.sampled_depth
        for depth in range(MAX_DEPTH):
            sizes = np.unique(nodes, return_counts=True)[1]
            leaf_fraction = (
                max(0.5**depth, sizes @ (sizes - 1) / n**2)
                * (2 * NormalDist().cdf(spill)) ** depth
            )
            direction = rng.standard_normal(sample.shape[1])
            group = tree._group(nodes, depth)
            split, deviation = _group_medians_and_deviations(
                sample @ direction, group, n_groups
            )
            split_dist = np.abs(sample @ direction - split[group])
            margin = spill * deviation[group]
            separation_prob = (split_dist > margin) * np.interp(
                (split_dist + margin) / distance, NORMAL_SCORES, NORMAL_TAILS
            )
            split[
                np.bincount(
                    group,
                    collision_prob * (1 - separation_prob) - MIN_COLLISION_PROBABILITY,
                    n_groups,
                )
                < 0
            ] = np.inf
            if np.isinf(split).all() or (
                depth >= MIN_DEPTH and leaf_fraction <= target_leaf_fraction
            ):
                break
            tree.levels.append((direction, split, spill * deviation))
            nodes = 2 * nodes + (sample @ direction > split[group])
            collision_prob *= 1 - separation_prob * np.isfinite(split[group])
        return tree, collision_prob

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Route ``vectors`` through the tree and return parallel arrays of row indices and leaf ids."""
        rows = np.arange(len(vectors))
        nodes = np.zeros(len(vectors), np.int64)
        for depth, (direction, split, margin) in enumerate(self.levels):
            group = self._group(nodes, depth)
            offset = (vectors @ direction)[rows] - split[group]
            in_left = offset <= margin[group]
            in_right = offset >= -margin[group]
            rows = np.append(rows[in_left], rows[in_right])
            nodes = np.append(2 * nodes[in_left], 2 * nodes[in_right] + 1)
        return rows, nodes


@dataclass(frozen=True)
class RandomProjectionForest:
    trees: list[RandomProjectionTree]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_total: int,
        threshold: float,
        recall: float,
        leaf_size: int,
        spill: float,
        seed: int,
    ) -> RandomProjectionForest:
        """Fit enough trees, with leaves of about ``leaf_size``, to reach ``recall`` for pairs at ``threshold``.

        ``sample`` holds unit vectors drawn from a population of ``n_total``.
        """
        deduped = _deduplicate_sample(sample, threshold)
        rng = np.random.default_rng(seed)
        leaf_fraction = leaf_size * len(sample) / (n_total * len(deduped))
        trees, miss_prob = [], np.ones(len(deduped))
        while miss_prob.mean() > 1 - recall or (
            len(trees) < MIN_TREES and miss_prob.any()
        ):
            tree, collision_prob = RandomProjectionTree.fit(
                deduped, leaf_fraction, math.sqrt(2 - 2 * threshold), spill, rng
            )
            trees = [*trees, tree]
            miss_prob = miss_prob * (1 - collision_prob)
        return cls(trees)

    def leaves(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and leaf ids for each tree. Ids are hashed to differ across trees and vector dimensions."""
        for tree_index, tree in enumerate(self.trees):
            rows, nodes = tree.leaves(vectors)
            yield rows, (
                hash_integers(
                    hash_integers(nodes) + (tree_index << 32 | vectors.shape[1])
                )
                >> 1
            ).astype(np.int64)


def _batch_by_dimension(
    embeddings: pa.ListArray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices and L2-normalised vectors, grouped by dimension."""
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        for batch_indices in np.array_split(
            indices, math.ceil(len(indices) / batch_size)
        ):
            yield batch_indices, _l2_normalise(
                embeddings.take(batch_indices).flatten().to_numpy().reshape(-1, dim)
            )


def _assign_leaves(
    vector_col: str, forests: Mapping[int, RandomProjectionForest]
) -> Column:
    """Return each vector's leaf ids from the forest for its dimension. An unsampled dimension gets a single leaf."""

    def route(batch: pa.Array) -> pa.Array:
        assignments = []
        for batch_indices, vectors in _batch_by_dimension(batch, ROUTING_BATCH_SIZE):
            forest = forests.get(
                vectors.shape[1], RandomProjectionForest([RandomProjectionTree([], 0)])
            )
            assignments += [
                (batch_indices[rows], leaves) for rows, leaves in forest.leaves(vectors)
            ]
        rows, leaves = np.hstack(assignments)
        return RaggedArray(
            leaves[np.argsort(rows)], lengths_to_offsets(np.bincount(rows))
        ).to_lists()

    return arrow_udf(route, "array<long>")(vector_col)


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    leaf_size: int = 256,
    spill: float = 0.05,
    seed: int = 0,
    sample_size: int = 8192,
) -> DataFrame:
    """Link rows of ``vec_id`` and ``embedding`` whose cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of other rows directly linked),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether the row has that id);
    other columns are dropped. Pairs below the threshold are never linked. A pair exactly at the threshold is found
    with probability of about ``recall``, more similar pairs with higher probability, and identical vectors always.
    Splits are fitted on a hash-based sample of about ``sample_size`` distinct vectors and applied to all vectors.
    ``spill`` is the margin around a split within which a vector goes to both children, in standard deviations of
    the node's projections.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked, nor are
    vectors of different dimensions. Rows with duplicate ids are linked like any others. Null ids sort
    last, so a component's id is null only if all its ids are null.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and 0 <= spill < 1):
        raise ValueError(
            "The threshold and the recall must lie between 0 and 1, and the spill from 0 below 1"
        )
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(embedding, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    digest = struct(
        xxhash64(embedding).alias("high"),
        xxhash64(size(embedding), embedding).alias("low"),
    )
    rows = vectors.select(
        "vec_id",
        row_key("vec_id", "embedding").alias("row"),
        when(is_finite & exists(embedding, lambda x: x != 0), digest).alias("digest"),
        embedding.alias("item"),
    )
    nodes = distinct_nodes(rows, ["item"])
    sample_fraction = min(1, sample_size / max(1, nodes.count()))
    sample = (
        nodes.where(deterministic_uniform(seed, "digest") < sample_fraction)
        .select("digest.*", "item")
        .toArrow()
        .sort_by("high")
    )
    forests = {
        unit_vectors.shape[1]: RandomProjectionForest.fit(
            unit_vectors,
            math.ceil(len(unit_vectors) / sample_fraction),
            threshold,
            recall,
            leaf_size,
            spill,
            seed,
        )
        for _, unit_vectors in _batch_by_dimension(
            sample["item"].combine_chunks(), sample.num_rows
        )
    }
    members = nodes.drop("digest").withColumns(
        {"cells": _assign_leaves("item", forests), "load": lit(1)}
    )
    links = find_verified_links(
        members, CosineSimilarity(threshold), LEAVES_PER_BLOCK * leaf_size
    )
    is_representative = (col("row.id") == col("component.id")).alias("kept")
    return with_links(rows.drop("item"), nodes, links).select(
        "vec_id", "n_links", "component_id", is_representative
    )
