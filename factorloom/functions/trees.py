"""Regression trees on integer labels, stored as flat arrays. A node may split between any two values.

Features are compared in single precision, as *codes*: integers that sort in the same order as the values.
Integer sums are exact in any order, so a tree does not depend on which task trains each of its nodes.

A node's id is its tree index times 2**32 plus its position in the tree: 1 for the root, and ``2p`` and
``2p + 1`` for the children of position ``p``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Sentinel feature indices: a leaf, an upper node that is not split yet, and one that continues in ``Subtrees``.
LEAF, OPEN, BELOW = -1, -2, -3
NODE_POSITION_MASK = 2**32 - 1
MAX_DEPTH = 30
MAX_LABEL = 2**28 - 1
# CDF of the Poisson distribution with mean 1, evaluated at 0, 1, 2 and so on.
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(15)])
# The odd number nearest to 2**64 over the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FLOAT32_MAX = float(np.finfo(np.float32).max)
TRAVERSAL_BATCH_SIZE = 2**17
# Features are processed in batches of about this many values, so that a batch fits in the CPU cache.
VALUE_BATCH_SIZE = 2**15
# Nearly all bootstrap counts are below this value.
TYPICAL_MAX_DRAWS = 4
# Bound on the relative float32 error of an approximate gain, including a safety margin.
GAIN_TOLERANCE = 1e-5


def uniform(keys: np.ndarray) -> np.ndarray:
    """Hash each integer to a deterministic number in [0, 1)."""
    hashes = keys.astype(np.uint64)
    for _ in range(3):
        hashes = (hashes ^ hashes >> 32) * HASH_MULTIPLIER
    return (hashes >> 11) / 2.0**53


def roots(n_trees: int) -> np.ndarray:
    return np.arange(n_trees) << 32 | 1


def get_child_ids(nodes: np.ndarray, goes_right) -> np.ndarray:
    return nodes + (nodes & NODE_POSITION_MASK) + goes_right


def bootstrap_counts(row_hashes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return how often each row, identified by its key hash, occurs in the bootstrap sample of a node's tree."""
    draws = uniform(row_hashes ^ nodes >> 32)
    counts = sum(
        (draws > cutoff).view(np.int8) for cutoff in POISSON_CDF[:TYPICAL_MAX_DRAWS]
    ).astype(np.int64)
    in_tail = counts == TYPICAL_MAX_DRAWS
    counts[in_tail] = np.searchsorted(POISSON_CDF, draws[in_tail])
    return counts


def _flip_negative_order(bits: np.ndarray) -> np.ndarray:
    """Reverse the order of negative numbers, whose floating-point bit patterns sort by magnitude."""
    return bits ^ (bits >> 31 & 0x7FFFFFFF)


def to_sortable_codes(values: np.ndarray) -> np.ndarray:
    # Adding zero normalizes -0.0 to 0.0.
    return _flip_negative_order(
        (values.clip(-FLOAT32_MAX, FLOAT32_MAX).astype(np.float32, order="C") + 0).view(
            np.int32
        )
    )


def midpoint_code(below: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Return the code of the midpoint of two values. It is less than ``above`` even if they are adjacent."""
    low, high = (
        _flip_negative_order(codes.astype(np.int32)).view(np.float32).astype(float)
        for codes in (below, above)
    )
    return np.minimum(to_sortable_codes((low + high) / 2), above - 1)


def mean_labels(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (totals + weights // 2) // weights


def feature_tiebreak_order(
    nodes: np.ndarray, features: np.ndarray, n_features: int
) -> np.ndarray:
    """Rank features to break ties between splits, starting from a pseudorandom feature for each node."""
    return (features - (uniform(nodes) * n_features).astype(np.int64)) % n_features


def gains(
    left_weight: np.ndarray,
    left_total: np.ndarray,
    weight: np.ndarray,
    total: np.ndarray,
) -> np.ndarray:
    """Return each split's reduction in squared error, times its node's weight. Totals are weighted label sums."""
    left = left_weight.astype(float)
    weight = weight.astype(float)
    gain = left_total * weight
    gain -= left * total.astype(float)
    gain *= gain
    left *= weight - left
    gain /= np.maximum(left, 1, out=left)
    return gain


def _batch_slices(entries: np.ndarray) -> Iterator[slice]:
    step = max(1, VALUE_BATCH_SIZE // entries.shape[1])
    return (slice(start, start + step) for start in range(0, len(entries), step))


def _find_split_candidates(
    approx_gains: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and position of each gain within twice the rounding error of its node's maximum."""
    max_gains = approx_gains.max(axis=0)
    best_sqrt = np.sqrt(
        np.maximum.reduceat(np.fmax(max_gains, 0), np.cumsum(sizes) - sizes)
    )
    cutoffs = np.repeat(
        np.maximum(best_sqrt * (1 - GAIN_TOLERANCE) - 2.01 * 2**32, 0) ** 2, sizes
    )
    pos = np.flatnonzero(max_gains >= cutoffs)
    candidates = np.flatnonzero(approx_gains.take(pos, axis=1) >= cutoffs[pos])
    feature = candidates // max(1, len(pos))
    return feature, pos[candidates - feature * len(pos)]


class _TreeLevel(NamedTuple):
    """The nodes at one depth, each with its sample count, sample ``weight`` and weighted label ``total``.

    ``entries`` has one row per feature, holding each node's sample indices sorted by that feature.
    """

    nodes: np.ndarray
    sizes: np.ndarray
    weight: np.ndarray
    total: np.ndarray
    entries: np.ndarray

    def rough_gains(self, weights: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Approximate the gain of a split after each entry, scaled per node. NaN where no gain is possible.

        sqrt(gain) is proportional to the left side's summed deviation from the node mean, divided by
        sqrt(left weight * right weight). Deviations are quantized and packed into one integer with their weights, so
        one cumulative sum gives both. Each has an error of at most 1 and they still sum to 0 within a node, so the
        error in sqrt(gain) is also at most 1.
        """
        (_, sizes, weight, total, entries), ends = self, np.cumsum(self.sizes)
        samples, starts = entries[0], ends - sizes
        sample_weights = weights.take(samples)
        deviations = (
            labels.take(samples) * np.repeat(weight, sizes) - np.repeat(total, sizes)
        ) * sample_weights.astype(float)
        abs_deviation_sum = np.add.reduceat(np.abs(deviations), starts)
        deviations *= np.repeat(2**30 / abs_deviation_sum.clip(1), sizes)
        rounded = np.rint(np.cumsum(deviations)).astype(np.int64)
        packed = np.empty(len(weights), np.int64)
        packed[samples] = np.diff(rounded, prepend=0) << 32 | sample_weights

        cum_weight = np.cumsum(weight)
        weight_dtype = np.float32 if cum_weight[-1] < 2**24 else float
        start_weight = np.repeat((cum_weight - weight).astype(weight_dtype), sizes)
        end_weight = np.repeat(
            np.where(abs_deviation_sum > 0, cum_weight, np.nan).astype(weight_dtype),
            sizes,
        )
        end_weight[ends - 1] = np.nan
        approx_gains = np.empty(entries.shape, np.float32)
        for batch in _batch_slices(entries):
            prefix_sums = packed.take(entries[batch], mode="wrap").cumsum(axis=1)
            gain = approx_gains[batch]
            left, gain[:] = (
                prefix_sums.astype(np.int32).astype(weight_dtype),
                prefix_sums,
            )
            right = end_weight - left
            left -= start_weight
            left *= right
            np.square(gain, out=gain)
            gain /= left
        return approx_gains

    def shortlist(
        self, codes: np.ndarray, approx_gains: np.ndarray, entry_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature and entry position of every candidate for a node's best split.

        Splits between equal values are invalid. Only nodes with such a candidate are rescanned to exclude them.
        """
        feature, pos = _find_split_candidates(approx_gains, self.sizes)
        has_ties = np.zeros(len(self.nodes), bool)
        has_ties[entry_nodes[pos[np.equal(*self.around(codes, feature, pos))]]] = True
        if not has_ties.any():
            return feature, pos
        rescan_pos = np.flatnonzero(np.repeat(has_ties, self.sizes))
        is_final = ~has_ties[entry_nodes[pos]]
        approx_gains = approx_gains.take(rescan_pos, axis=1)
        for gain, values, samples in zip(approx_gains, codes, self.entries):
            sorted_codes = values.take(samples.take(rescan_pos))
            gain[:-1][sorted_codes[:-1] == sorted_codes[1:]] = -1
        new_feature, new_pos = _find_split_candidates(
            approx_gains, self.sizes[has_ties]
        )
        return np.append(feature[is_final], new_feature), np.append(
            pos[is_final], rescan_pos[new_pos]
        )

    def around(
        self, codes: np.ndarray, feature: np.ndarray, pos: np.ndarray
    ) -> list[np.ndarray]:
        """Return the codes on either side of the splits that follow the entries at ``pos``."""
        flat_pos = feature * self.entries.shape[1] + pos
        row_offset = feature * codes.shape[1]
        return [
            codes.take(row_offset + self.entries.take(idx))
            for idx in (flat_pos, flat_pos + 1)
        ]

    def best_splits(
        self, codes: np.ndarray, weights: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find each node's highest-gain split using exact sums, skipping nodes with no positive gain.

        Returns the node index, the feature, the last entry on the left, and the left side's size, weight and total.
        Ties are broken by the node's pseudorandom feature order, then by the lowest value.
        """
        (n_features, n_samples), ends = self.entries.shape, np.cumsum(self.sizes)
        entry_nodes = np.repeat(np.arange(len(ends)), self.sizes)
        feature, pos = self.shortlist(
            codes, self.rough_gains(weights, labels), entry_nodes
        )
        node_idx = entry_nodes[pos]
        weight = self.weight[node_idx]
        total = self.total[node_idx]
        n_right = ends[node_idx] - pos - 1
        n_left = self.sizes[node_idx] - n_right
        right_start = feature * n_samples + pos + 1

        # Sum only the shorter side of each split, unless summing all entries is cheaper.
        is_left = n_left <= n_right
        lengths = np.minimum(n_left, n_right)
        entries = self.entries.ravel()
        starts = right_start - lengths * is_left
        if (n_summed := lengths.sum()) < len(entries):
            offsets = np.cumsum(lengths) - lengths
            entries = entries.take(
                np.repeat(starts - offsets, lengths) + np.arange(n_summed)
            )
            starts = offsets
        sample_weights = weights.take(entries)
        left_sums = []
        for values, node_sum in (
            (sample_weights, weight),
            (sample_weights * labels.take(entries), total),
        ):
            prefix_sums = np.cumsum(values)
            side_sum = (
                prefix_sums[starts + lengths - 1] - prefix_sums[starts] + values[starts]
            )
            left_sums.append(np.where(is_left, side_sum, node_sum - side_sum))

        gain = gains(*left_sums, weight, total)
        best_gain = np.zeros(len(ends))
        np.maximum.at(best_gain, node_idx, gain)
        tied = np.flatnonzero((gain == best_gain[node_idx]) & (gain > 0))
        no_split = n_features << 32
        rank = (
            feature[tied]
            + feature_tiebreak_order(self.nodes, 0, n_features)[node_idx[tied]]
        )
        best_key = np.full(len(ends), no_split)
        np.minimum.at(
            best_key,
            node_idx[tied],
            rank - n_features * (rank >= n_features) << 32 | tied,
        )
        selected = best_key[best_key < no_split] & NODE_POSITION_MASK
        return tuple(
            values[selected] for values in (node_idx, feature, pos, n_left, *left_sums)
        )

    def parted(self, sides: np.ndarray, n_left: int, n_right: int) -> np.ndarray:
        """Stably partition the entries into side 1 (left), then side 2 (right). Overwrites this level's entries."""
        n_features = len(self.entries)
        entries = self.entries.ravel()[: n_features * (n_left + n_right)].reshape(
            n_features, -1
        )
        for batch in _batch_slices(self.entries):
            samples = self.entries[batch]
            side = sides.take(samples.ravel(), mode="wrap")
            left, right = (
                samples.take((side == s).nonzero()[0], mode="wrap").reshape(
                    len(samples), -1
                )
                for s in (1, 2)
            )
            entries[batch, :n_left], entries[batch, n_left:] = left, right
        return entries


def _traverse_to_leaves(
    node_idx: np.ndarray, row: np.ndarray, codes: np.ndarray, feature, value, left_child
) -> np.ndarray:
    """Advance ``node_idx`` in place until each ``row`` of ``codes`` reaches a node without a split."""
    active = np.flatnonzero(feature[node_idx] >= 0)
    while len(active):
        current = node_idx[active]
        node_idx[active] = current = left_child[current] + (
            codes[feature[current], row[active]] > value[current]
        )
        active = active[feature[current] >= 0]
    return node_idx


class UpperTrees(NamedTuple):
    """The upper nodes of a subset of a forest's trees, sorted by id.

    ``value`` holds the approximate mean label for an ``OPEN`` node, and the subtree group for a ``BELOW`` node.
    """

    node: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.node & NODE_POSITION_MASK == 1)

    def above(self, nodes: np.ndarray) -> UpperTrees:
        """Return only the trees that contain ``nodes``."""
        mask = np.isin(self.node >> 32, nodes >> 32)
        return UpperTrees(*(values[mask] for values in self))

    def descents(
        self, codes: np.ndarray, row_hashes: np.ndarray | None = None
    ) -> Iterator[tuple]:
        """Yield batches of (row, terminal node index, weight). With ``row_hashes``, skip out-of-bag rows."""
        left_child = np.searchsorted(self.node, get_child_ids(self.node, 0))
        roots = self.roots
        n_rows = codes.shape[1]
        step = math.ceil(TRAVERSAL_BATCH_SIZE / n_rows)
        for batch in (
            roots[start : start + step] for start in range(0, len(roots), step)
        ):
            weights = (
                np.ones((len(batch), n_rows), int)
                if row_hashes is None
                else bootstrap_counts(row_hashes, self.node[batch, None])
            )
            tree, row = np.nonzero(weights)
            yield row, _traverse_to_leaves(
                batch[tree], row, codes, self.feature, self.value, left_child
            ), weights[tree, row]


class Subtrees(NamedTuple):
    """The subtrees rooted at ``tops``, in breadth-first order. Each internal node has two consecutive children."""

    tops: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    @classmethod
    def grow(
        cls,
        reached: np.ndarray,
        codes: np.ndarray,
        weights: np.ndarray,
        labels: np.ndarray,
        max_depth: int,
    ):
        """Grow a subtree from each node that the samples have ``reached``. ``codes`` has one row per feature.

        Samples are sorted once per feature. Each level preserves that order, with all left children before right ones.
        """
        root_ids, root_idx, sizes = np.unique(
            reached, return_inverse=True, return_counts=True
        )
        codes = np.ascontiguousarray(codes)
        weights = weights.astype(np.int64)
        labels = labels.astype(np.int64)
        weight, total = np.zeros((2, len(root_ids)), np.int64)
        np.add.at(weight, root_idx, weights)
        np.add.at(total, root_idx, weights * labels)

        def can_split(nodes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return (sizes > 1) & (nodes & NODE_POSITION_MASK < 2**max_depth)

        samples = np.flatnonzero(can_split(root_ids, sizes)[root_idx])
        root_idx = root_idx.astype(np.min_scalar_type(len(root_ids)))
        entries = np.empty((len(codes), len(samples)), np.int64)
        for feature_entries, values in zip(entries, codes):
            sorted_samples = (
                np.sort(values.take(samples).astype(np.int64) << 32 | samples)
                & NODE_POSITION_MASK
            )
            feature_entries[:] = sorted_samples.take(
                np.argsort(root_idx.take(sorted_samples), kind="stable")
            )

        nodes, rank, sides, levels = (
            root_ids,
            np.arange(len(root_ids)),
            np.empty(len(reached), np.int8),
            [],
        )
        while len(nodes):
            features = np.full(len(nodes), LEAF, np.int16)
            values = np.empty(len(nodes), np.int32)
            values[rank] = mean_labels(total, weight)
            levels.append((features, values))
            if not entries.size:
                break
            active = np.flatnonzero(can_split(nodes, sizes))
            level = _TreeLevel(
                nodes[active], sizes[active], weight[active], total[active], entries
            )
            internal, feature, pos, *left_stats = level.best_splits(
                codes, weights, labels
            )
            rank = rank[active[internal]]
            features[rank], values[rank] = feature, midpoint_code(
                *level.around(codes, feature, pos)
            )

            rank, nodes = 2 * np.cumsum(features != LEAF)[rank] - 2, get_child_ids(
                level.nodes[internal], 0
            )
            rank, nodes = np.concatenate([rank, rank + 1]), np.concatenate(
                [nodes, nodes + 1]
            )
            sizes, weight, total = (
                np.concatenate([left, parent[internal] - left])
                for left, parent in zip(left_stats, level[1:4])
            )
            # Sorted by the split feature, a node's samples form two runs. Those that reach a leaf get side 0.
            splittable = can_split(nodes, sizes).reshape(2, -1)
            offsets = np.zeros(len(active), np.int64)
            run_sides = np.zeros((len(active), 2), np.int8)
            lengths = np.zeros((len(active), 2), np.int64)
            run_sides[internal, 0], run_sides[internal, 1] = (
                splittable[0],
                2 * splittable[1],
            )
            lengths[internal, 0], offsets[internal] = (
                left_stats[0],
                feature * entries.shape[1],
            )
            lengths[:, 1] = level.sizes - lengths[:, 0]
            ordered = entries.take(
                np.repeat(offsets, level.sizes) + np.arange(entries.shape[1])
            )
            sides[ordered & NODE_POSITION_MASK] = np.repeat(
                run_sides.ravel(), lengths.ravel()
            )
            entries = level.parted(
                sides, *(sizes.reshape(2, -1) * splittable).sum(axis=1)
            )
        return cls(root_ids, *map(np.concatenate, zip(*levels)))

    def predict(self, reached: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample, starting from the subtree root it has ``reached``."""
        left_child = len(self.tops) + 2 * (np.cumsum(self.feature != LEAF) - 1)
        node_idx = np.searchsorted(self.tops, reached)
        row = np.arange(len(reached))
        return self.value[
            _traverse_to_leaves(
                node_idx, row, codes, self.feature, self.value, left_child
            )
        ]
