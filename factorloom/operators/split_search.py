"""Exact best-split search for tree nodes of any size, using branch and bound on histograms.

Each pass aggregates a node's rows map-side into histogram *cells* (intervals of a feature's values). The sums
give the exact gain of a split after each cell, and a cell's label variance bounds the gain of any split within
it. The next pass subdivides only the cells whose upper bound exceeds the best gain so far, until each holds a
single value. The result matches a sort-based search without shuffling any training rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from factorloom.functions import trees
from factorloom.functions.trees import OPEN, UpperTrees
from factorloom.operators.training_blocks import FoldRows, TrainingBlocks
from factorloom.session import materialize, get_shuffle_partitions

# Approximate maximum number of ranges per refinement pass. They are broadcast, at about 150 bytes each.
RANGES_AT_ONCE = 2**18
# Target total number of cells per pass, and minimum number of cells per range.
CELLS_PER_PASS, LEAST_CELLS = 2**22, 16
CELLS_PER_TASK = 2**19
# Relative margin added to upper bounds to allow for rounding error.
MARGIN = 1e-6
# A histogram cell: its packed range and cell indices, its min and max values, and the sums of its rows' weights,
# weighted labels, and squared deviations from the node's ``centre``. Each field has a matching merge ufunc.
CELL_DTYPE = np.dtype(
    {
        "names": "slot low high weight total squares".split(),
        "formats": "i8 i4 i4 i8 i8 f8".split(),
    }
)
CELL_MERGE_UFUNCS = (np.minimum, np.minimum, np.maximum, np.add, np.add, np.add)
# A range of one feature's values in a node: its identifiers, its bounds, and the sums within, before and after it.
NODE_FEATURE_COLUMNS = ("site", "fold", "node", "centre", "feature", "turn")
RANGE_STAT_COLUMNS = (
    "low",
    "high",
    "following",
    "weight",
    "total",
    "weight_before",
    "total_before",
    "weight_after",
    "total_after",
)
RANGE_SCHEMA = ", ".join(
    f"{name} long" for name in (*NODE_FEATURE_COLUMNS, *RANGE_STAT_COLUMNS)
)


def _reduce_by_slot(
    ufunc: np.ufunc, start, slots: np.ndarray, values: np.ndarray, n_slots: int
) -> np.ndarray:
    result = np.full(n_slots, start, values.dtype)
    ufunc.at(result, slots, values)
    return result


class _SearchRanges:
    """The value ranges, from ``low`` to ``high``, that a pass builds histograms over for one fold's nodes."""

    def __init__(
        self,
        ranges: pd.DataFrame,
        trunk: UpperTrees,
        edges: np.ndarray,
        n_cells: int | None,
    ):
        """``ranges`` must be sorted by feature, node and value, and indexed by consecutive range numbers."""
        self.low, self.high, node, feature, weight = (
            ranges[["low", "high", "node", "feature", "weight"]].to_numpy().T
        )
        self.first = ranges.index[0]
        self.trunk = trunk.above(node)
        self.edges = edges
        self.nodes, self.member = np.unique(
            np.searchsorted(self.trunk.node, node), return_inverse=True
        )
        self.bounds = np.searchsorted(feature, np.arange(len(edges) + 1))
        self.step = n_cells and np.where(
            weight <= n_cells, 1, (self.high - self.low) // n_cells + 1
        )

    def _cells(
        self, feature: int, node_idx: np.ndarray, row: np.ndarray, fold_rows: FoldRows
    ):
        """Return the samples within the feature's ranges, their slots, and each slot's range and cell indices."""
        feature_slice = slice(*self.bounds[feature : feature + 2])
        n_bins = self.edges.shape[1] + 1
        slots = node_idx * n_bins + fold_rows.bins[feature].take(row)
        if self.step is None:
            range_idx, cell_idx = np.divmod(np.arange(len(self.nodes) * n_bins), n_bins)
            return slice(None), slots, feature_slice.start + range_idx, cell_idx
        # Each range lies within one bin, so a bin lookup cheaply filters out most samples.
        bin_mask = np.zeros(len(self.nodes) * n_bins, bool)
        bin_mask[
            self.member[feature_slice] * n_bins
            + np.searchsorted(self.edges[feature], self.low[feature_slice])
        ] = True
        samples = np.flatnonzero(bin_mask.take(slots))
        node_idx = node_idx[samples]
        codes = fold_rows.codes[feature, row[samples]]
        range_idx = np.searchsorted(
            (self.member[feature_slice] << 32) + self.high[feature_slice],
            (node_idx << 32) + codes,
        )
        range_idx = np.minimum(feature_slice.start + range_idx, feature_slice.stop - 1)
        in_range = (
            (self.member[range_idx] == node_idx)
            & (self.low[range_idx] <= codes)
            & (codes <= self.high[range_idx])
        )
        cell_keys = (
            range_idx << 32 | (codes - self.low[range_idx]) // self.step[range_idx]
        )
        cell_keys, slots = np.unique(cell_keys[in_range], return_inverse=True)
        return (
            samples[in_range],
            slots,
            cell_keys >> 32,
            cell_keys & trees.NODE_POSITION_MASK,
        )

    def histograms(self, fold_rows: FoldRows) -> Iterator[np.ndarray]:
        """Yield the non-empty histogram cells for each batch of trees."""
        node_lookup = np.full(len(self.trunk.node), -1)
        limits = np.iinfo(np.int32)
        node_lookup[self.nodes] = np.arange(len(self.nodes))
        for assignments in self.trunk.descents(fold_rows.codes, fold_rows.tickets):
            row, trunk_idx, weight = (
                values[node_lookup[assignments[1]] >= 0] for values in assignments
            )
            node_idx = node_lookup[trunk_idx]
            labels = fold_rows.labels[row]
            feature_histograms = []
            sums = (
                weight,
                weight * labels,
                weight * (labels - self.trunk.value[trunk_idx]).astype(float) ** 2,
            )
            for feature in np.flatnonzero(np.diff(self.bounds)):
                samples, slots, range_idx, cell_idx = self._cells(
                    feature, node_idx, row, fold_rows
                )
                codes = fold_rows.codes[feature].take(row[samples])
                fields = [
                    self.first + range_idx << 32 | cell_idx,
                    _reduce_by_slot(
                        np.minimum, limits.max, slots, codes, len(cell_idx)
                    ),
                    _reduce_by_slot(
                        np.maximum, limits.min, slots, codes, len(cell_idx)
                    ),
                    *(
                        _reduce_by_slot(
                            np.add, 0, slots, values[samples], len(cell_idx)
                        )
                        for values in sums
                    ),
                ]
                feature_histograms.append(fields)
            cells = np.rec.fromarrays(
                map(np.concatenate, zip(*feature_histograms)), dtype=CELL_DTYPE
            )
            yield cells.compress(cells["weight"] > 0)


def _merge_histograms(histograms: list[bytes]) -> np.ndarray:
    cells = np.frombuffer(b"".join(histograms), CELL_DTYPE)
    cells = cells.take(np.argsort(cells["slot"], kind="stable"))
    starts = np.flatnonzero(np.diff(cells["slot"], prepend=-1))
    fields = [
        ufunc.reduceat(cells[name], starts)
        for name, ufunc in zip(CELL_DTYPE.names, CELL_MERGE_UFUNCS)
    ]
    return np.rec.fromarrays(fields, dtype=CELL_DTYPE)


def _cells_to_ranges(cells: np.ndarray, parent_ranges: pd.DataFrame) -> pd.DataFrame:
    """Convert sorted cells to subranges of their parent ranges, updating the sums before and after each."""
    parent_idx = cells["slot"] >> 32
    ranges = parent_ranges.take(parent_idx).reset_index(drop=True)
    is_last = np.diff(parent_idx, append=-1) != 0
    ranges["following"] = np.where(is_last, ranges.following, np.roll(cells["low"], -1))
    for name in ("low", "high", "weight", "total"):
        ranges[name] = cells[name].astype(np.int64)
    for name in ("weight", "total"):
        siblings = ranges[name].groupby(parent_idx)
        ranges[f"{name}_before"] += siblings.cumsum() - ranges[name]
        ranges[f"{name}_after"] += siblings.transform("sum") - siblings.cumsum()
    return ranges


def _evaluate_split_gains(
    cells: np.ndarray, parent_ranges: pd.DataFrame
) -> pd.DataFrame:
    """Return each node's best cell by split ``gain`` (``leads``) and the cells that need refinement (``is_open``).

    If a cell's labels were all equal, the gain within it would be convex and so peak at an endpoint. By the
    Cauchy-Schwarz inequality, the label variance bounds how far any partial label sum can deviate from that case.
    """
    ranges = _cells_to_ranges(cells, parent_ranges)
    w_before, w_cell, w_after = (
        ranges[f"weight{suffix}"].to_numpy() for suffix in ("_before", "", "_after")
    )
    total_before, total, total_after = (
        ranges[f"total{suffix}"].to_numpy() for suffix in ("_before", "", "_after")
    )
    node_sums = w_before + w_cell + w_after, total_before + total + total_after
    start_gain = trees.gains(w_before, total_before, *node_sums)
    gain = trees.gains(w_before + w_cell, total_before + total, *node_sums)
    sse = (
        cells["squares"] * (1 + MARGIN)
        - (total - ranges.centre.to_numpy() * w_cell).astype(float) ** 2 / w_cell
    )
    denom = np.sqrt(w_before) * np.sqrt(w_after) + np.sqrt(w_before + w_cell) * np.sqrt(
        w_after + w_cell
    )
    upper_bound = (
        np.sqrt(np.maximum(start_gain, gain))
        + node_sums[0] * np.sqrt(w_cell * sse.clip(0)) / denom
    ) ** 2 * (1 + MARGIN)

    ranges["gain"] = gain
    ranges["best"] = np.maximum(
        ranges.best, ranges.groupby("site").gain.transform("max")
    )
    ranges["leads"] = ranges.index.isin(
        _select_best_splits(ranges[ranges.gain == ranges.best]).index
    )
    ranges["is_open"] = (ranges.low < ranges.high) & (upper_bound > ranges.best)
    return ranges[ranges.leads | ranges.is_open]


def _select_best_splits(ranges: pd.DataFrame) -> pd.DataFrame:
    """Return each node's highest-gain split, breaking ties by feature order (``turn``) and then lowest value."""
    return ranges.sort_values(
        ["gain", "turn", "low"], ascending=[False, True, True]
    ).drop_duplicates("site")


def _max_cell_count(
    blocks: TrainingBlocks, ranges: pd.DataFrame, n_cells: int | None
) -> int:
    return (
        int(ranges.weight.clip(upper=n_cells).sum())
        if n_cells
        else len(ranges) * (blocks.edges.shape[1] + 1)
    )


def find_candidate_cells(
    blocks: TrainingBlocks,
    trunks: Mapping[int, UpperTrees],
    ranges: pd.DataFrame,
    n_cells: int | None = None,
) -> DataFrame:
    """Run one pass: divide each range into ``n_cells`` (or the stored bins if None) and evaluate the split gains."""
    ranges = ranges[[*NODE_FEATURE_COLUMNS, *RANGE_STAT_COLUMNS, "best"]].sort_values(
        ["fold", "feature", "node", "low"], ignore_index=True
    )
    fold_ranges = {
        fold: _SearchRanges(group, trunks[fold], blocks.edges, n_cells)
        for fold, group in ranges.groupby("fold")
    }
    max_cells = _max_cell_count(blocks, ranges, n_cells)
    n_tasks = max(
        get_shuffle_partitions(blocks.stored.sparkSession),
        math.ceil(max_cells / CELLS_PER_TASK),
    )
    task_by_range = (
        (ranges.site.rank(method="min").to_numpy(int) - 1) * n_tasks // len(ranges)
    )

    def build_partial_histograms(fold: int, fold_rows: FoldRows):
        for cells in fold_ranges[fold].histograms(fold_rows):
            tasks = task_by_range[cells["slot"] >> 32]
            for task in np.flatnonzero(np.bincount(tasks)):
                yield {
                    "task": [task],
                    "histogram": [cells.compress(tasks == task).tobytes()],
                }

    def evaluate_partition(batches):
        # Merge histograms incrementally, so a node can span any number of blocks.
        cells = np.empty(0, CELL_DTYPE)
        for batch in batches:
            cells = _merge_histograms([cells.tobytes(), *batch.histogram])
        if len(cells):
            yield _evaluate_split_gains(cells, ranges)

    histograms = blocks.scan(
        list(fold_ranges), build_partial_histograms, "task int, histogram binary"
    ).repartitionById(n_tasks, "task")
    return histograms.mapInPandas(
        evaluate_partition,
        f"{RANGE_SCHEMA}, best double, gain double, leads boolean, is_open boolean",
    )


def build_initial_ranges(
    trunks: Mapping[int, UpperTrees], n_features: int
) -> pd.DataFrame:
    """Build one range covering all values for each feature of each ``OPEN`` node. ``site`` identifies the node."""
    fold_nodes = [
        (np.full(len(trunk.node), fold), *trunk) for fold, trunk in trunks.items()
    ]
    fold, node, state, centre = map(np.concatenate, zip(*fold_nodes))
    node_idx, feature = np.nonzero(
        np.repeat((state == OPEN)[:, None], n_features, axis=1)
    )
    columns = {
        "site": node_idx,
        "fold": fold[node_idx],
        "node": node[node_idx],
        "centre": centre[node_idx],
        "feature": feature,
    }
    columns |= {
        "turn": trees.feature_tiebreak_order(node[node_idx], feature, n_features),
        "best": np.zeros(len(node_idx)),
    }
    return pd.DataFrame(columns | dict.fromkeys(RANGE_STAT_COLUMNS, 0))


def find_best_split_cells(
    blocks: TrainingBlocks, trunks: Mapping[int, UpperTrees]
) -> pd.DataFrame:
    """Find the cell just before the best split of each non-empty ``OPEN`` node; ``following`` is the next value.

    Only the best cells and those needing refinement are collected to the driver, in batches of about
    ``RANGES_AT_ONCE``.
    """

    def search(ranges: pd.DataFrame, n_cells: int | None) -> pd.DataFrame:
        cells = find_candidate_cells(blocks, trunks, ranges, n_cells)
        n_batches = 1
        best_splits = []
        if _max_cell_count(blocks, ranges, n_cells) > RANGES_AT_ONCE:
            cells = materialize(cells)
            n_batches = max(1, math.ceil(cells.count() / RANGES_AT_ONCE))
        for batch_idx in range(n_batches):
            batch = (
                cells.where(
                    f"pmod(hash(site, feature, low), {n_batches}) = {batch_idx}"
                )
                .toArrow()
                .to_pandas()
            )
            best_splits.append(batch[batch.leads])
            if n_open := int(batch.is_open.sum()):
                best_splits.append(
                    search(
                        batch[batch.is_open], max(LEAST_CELLS, CELLS_PER_PASS // n_open)
                    )
                )
            best_splits = [
                _select_best_splits(pd.concat(best_splits, ignore_index=True))
            ]
        return best_splits[0]

    return search(build_initial_ranges(trunks, len(blocks.edges)), None)
