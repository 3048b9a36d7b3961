"""Random forests of fully grown regression trees, trained for all folds at once.

Each tree has its own bootstrap sample: a Poisson weight per row, derived from a hash of the seed, tree and row key.
Each node uses the exact best split, with the threshold midway between two of its rows' values. Nodes too large for
one task are split using distributed histograms, without shuffling the rows; they form the upper trees (``trunks``).
The smaller nodes below them, or entire trees if small enough, are assigned to subtree groups (``groves``), whose
tasks grow the subtrees (``branches``) with the same split rule (Panda et al., "PLANET", 2009). The boundary between
upper trees and subtrees therefore does not affect predictions.

MLlib's random forest is not used because it only splits at bin boundaries, fits one fold at a time and collects the
trees on the driver. Fully grown trees are as large as their training data, so here they are kept in DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from factorloom.functions import trees
from factorloom.functions.trees import (
    BELOW,
    LEAF,
    OPEN,
    MAX_LABEL,
    Subtrees,
    UpperTrees,
)
from factorloom.functions.values import name_array, number_array
from factorloom.operators.blocks import (
    TASKS_PER_PARTITION,
    CogroupedTables,
    first_value,
    per_group,
    stack_arrays,
)
from factorloom.operators.folds import (
    FOLD_KEY,
    FOLD_SCHEMA,
    filter_to_training_months,
    get_test_rows,
)
from factorloom.operators.panel import PANEL_KEY
from factorloom.operators.split_search import find_best_split_cells
from factorloom.operators.training_blocks import Fold, FoldRows, TrainingBlocks
from factorloom.session import block_rows, materialize, get_shuffle_partitions

SUBTREE_GROUP_KEY = (*FOLD_KEY, "grove")
SCALE_SCHEMA = f"{FOLD_SCHEMA}, n_train long, low double, high double"
TRUNK_SCHEMA = f"{FOLD_SCHEMA}, node long, feature int, value long"
BRANCH_COLUMNS = "tops binary, feature binary, value binary"
BRANCH_TYPES = (np.int64, np.int16, np.int32)
ROUTED_ROW_SCHEMA = (
    "grove long, codes binary, reached array<long>, votes long, n_trees int"
)
# Approximate maximum number of large nodes per level in one batch of trees. This bounds the size of the upper
# trees that a batch broadcasts: two nodes per large node and level, or about two million in total.
OPEN_AT_ONCE = 2**15
# Target bootstrap samples per subtree group, as a multiple of the block size. Also the weight of a row being scored.
ROW_WEIGHT = 10
# Capacity multiplier for subtree groups that contain entire trees.
WHOLE_TREE_CAPACITY_FACTOR = 4
# Maximum samples in a node grown by one task, as a multiple of the block size. Each uses about 20 bytes per feature.
NODE_WEIGHT = 8
SAMPLE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. ``n_bins`` only initializes the split search for large nodes; predictions are unaffected."""

    n_trees: int = 100
    max_depth: int = trees.MAX_DEPTH
    seed: int = 42
    n_bins: int = 32

    def __post_init__(self):
        if not (
            self.n_trees > 0
            and 0 <= self.max_depth <= trees.MAX_DEPTH
            and 2 <= self.n_bins <= 256
        ):
            raise ValueError(
                f"A forest needs trees, a depth of at most {trees.MAX_DEPTH}, and 2 to 256 bins."
            )


DEFAULT_FOREST_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class SubtreeGroups:
    """Serialized training ``rows`` per subtree group, and a ``grow`` function that builds one group's subtrees."""

    rows: DataFrame
    grow: Callable[[pa.Table], Iterator[Subtrees]]

    def branches(self, n_tasks: int) -> DataFrame:
        """Return the serialized subtrees of all groups as a DataFrame."""
        grow_subtrees = self.grow

        def grow_and_serialize(grove: pa.Table):
            fields = zip(Subtrees._fields, zip(*grow_subtrees(grove)))
            return {
                name: [values.tobytes() for values in arrays] for name, arrays in fields
            }

        task_df = self.rows.withColumn("task", pmod("grove", lit(n_tasks)).cast("int"))
        return per_group(
            task_df.repartitionById(n_tasks, "task"),
            ["task", *SUBTREE_GROUP_KEY],
            grow_and_serialize,
            BRANCH_COLUMNS,
        ).drop("task")


@dataclass(frozen=True)
class ForestModels:
    """Fitted forests stored as three tables. ``scales`` has one row per fold with its features, seed and label range.

    ``groves`` is set when the subtrees are not materialized. Rows are then scored in the tasks that grow the subtrees.
    """

    scales: DataFrame
    trunks: DataFrame
    branches: DataFrame
    groves: SubtreeGroups | None = None

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {"scales": self.scales, "trunks": self.trunks, "branches": self.branches}


def _build_feature_vector(features: Sequence[str]):
    """Build the feature array column, using a single constant feature if ``features`` is empty."""
    return (number_array(features) if features else array(lit(0.0))).alias("point")


def _hash_row_key(seed: int) -> Column:
    return xxhash64(lit(seed), *PANEL_KEY).alias("ticket")


def _pandas_to_spark(
    spark: SparkSession, rows: pd.DataFrame, columns: str
) -> DataFrame:
    schema = StructType.fromDDL(columns)
    return spark.createDataFrame(
        pa.Table.from_pandas(rows[schema.names], preserve_index=False), schema
    )


def _iter_root_batches(
    folds: Sequence[Fold], n_trees: int, limit: int
) -> Iterator[pd.DataFrame]:
    """Yield all tree roots in batches with at most about ``OPEN_AT_ONCE`` nodes larger than ``limit`` per level."""
    fold_ids = np.repeat(np.arange(len(folds)), n_trees)
    roots = pd.DataFrame(
        {
            "fold": fold_ids,
            "node": np.tile(trees.roots(n_trees), len(folds)),
            "feature": OPEN,
            "value": 0,
        }
    )
    max_open_nodes = 1 + np.array([fold.n_train for fold in folds])[fold_ids] // limit
    return (
        batch.assign(weight=0)
        for _, batch in roots.groupby((np.cumsum(max_open_nodes) - 1) // OPEN_AT_ONCE)
    )


def _group_trunks_by_fold(nodes: pd.DataFrame) -> dict[int, UpperTrees]:
    nodes_by_fold = nodes.sort_values("node").groupby("fold")
    return {
        fold_id: UpperTrees(*(group[name].to_numpy() for name in UpperTrees._fields))
        for fold_id, group in nodes_by_fold
    }


def _split_nodes(cells: pd.DataFrame, max_depth: int, limit: int) -> list[pd.DataFrame]:
    """Apply the best splits and return the nodes and their children (``OPEN`` if larger than ``limit``, else ``BELOW``)."""
    should_split = (cells.gain > 0) & (
        cells.node & trees.NODE_POSITION_MASK < 2**max_depth
    )
    cells = cells.assign(
        weight=cells.weight_before + cells.weight,
        total=cells.total_before + cells.total,
    )
    mean = trees.mean_labels(
        cells.total + cells.total_after, cells.weight + cells.weight_after
    )
    splits = cells[should_split]
    new_nodes = [
        cells.assign(feature=LEAF, value=mean)[~should_split],
        splits.assign(
            value=trees.midpoint_code(
                splits.high.to_numpy(), splits.following.to_numpy()
            )
        ),
    ]
    child_stats = (splits.weight, splits.total), (
        splits.weight_after,
        splits.total_after,
    )
    for is_right, (weight, total) in enumerate(child_stats):
        child = splits.assign(
            node=trees.get_child_ids(splits.node, is_right), weight=weight
        )
        new_nodes.append(
            child.assign(
                feature=np.where(weight > limit, OPEN, BELOW),
                value=trees.mean_labels(total, weight),
            )
        )
    return new_nodes


def _compute_root_weights(
    blocks: TrainingBlocks, roots: pd.DataFrame, limit: int
) -> pd.DataFrame:
    """Return non-empty ``roots`` with their sample count as ``weight``: ``OPEN`` if above ``limit``, else ``BELOW``."""
    trees_by_fold = _group_trunks_by_fold(roots)

    def count_samples(fold_id: int, rows: FoldRows):
        nodes = trees_by_fold[fold_id].node
        weights = [trees.bootstrap_counts(rows.tickets, node).sum() for node in nodes]
        yield {"fold": np.full(len(nodes), fold_id), "node": nodes, "weight": weights}

    root_weights = blocks.scan(
        list(trees_by_fold), count_samples, "fold long, node long, weight long"
    ).where("weight > 0")
    root_weights = (
        root_weights.groupBy("fold", "node")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
        .to_pandas()
    )
    return root_weights.assign(
        feature=np.where(root_weights.weight > limit, OPEN, BELOW), value=0
    )


def _grow_trunks(
    blocks: TrainingBlocks, roots: pd.DataFrame, max_depth: int, limit: int
) -> pd.DataFrame:
    """Split nodes larger than ``limit`` level by level until none remain. Trees with no samples are dropped."""
    nodes = _compute_root_weights(blocks, roots, limit)
    while (nodes.feature == OPEN).any():
        new_nodes = _split_nodes(
            find_best_split_cells(blocks, _group_trunks_by_fold(nodes)),
            max_depth,
            limit,
        )
        nodes = pd.concat(
            [nodes[nodes.feature != OPEN], *(pdf[nodes.columns] for pdf in new_nodes)],
            ignore_index=True,
        )
    return nodes


def _assign_subtree_groups(
    nodes: pd.DataFrame, start_id: int, capacity: int, n_tasks: int
) -> pd.DataFrame:
    """Assign subtree roots to groups of about ``capacity`` samples, with group IDs starting at ``start_id``.

    Groups are smaller if tasks would otherwise be idle. Nodes at the same position in different trees are grouped
    together because they share many rows, and each row is sent to a group only once. Entire trees share all their
    rows, so their groups are larger. Groups within a fold are roughly equal in size.
    """
    roots = nodes[nodes.feature == BELOW]
    roots = roots.assign(place=roots.node & trees.NODE_POSITION_MASK).sort_values(
        ["fold", "place", "node"]
    )
    by_fold = roots.groupby("fold")
    group_size = capacity * np.where(
        by_fold.place.transform("max") == 1, WHOLE_TREE_CAPACITY_FACTOR, 1
    )
    group_size = np.minimum(group_size, math.ceil(roots.weight.sum() / n_tasks))
    fold_weight = by_fold.weight.transform("sum")
    group_index = (
        (by_fold.weight.cumsum() - 1)
        * ((fold_weight - 1) // group_size + 1)
        // fold_weight
    )
    roots = roots.assign(value=start_id + roots.groupby(["fold", group_index]).ngroup())
    return pd.concat([nodes[nodes.feature != BELOW], roots[nodes.columns]])


def _build_subtree_groups(
    blocks: TrainingBlocks, nodes: pd.DataFrame, max_depth: int
) -> SubtreeGroups:
    """Serialize each training row and route it to the groups that will grow the subtrees it reaches."""
    trees_by_fold = _group_trunks_by_fold(nodes)
    folds = blocks.folds
    record_dtype = np.dtype(
        [
            ("ticket", np.int64),
            ("label", np.int32),
            ("codes", np.int32, (len(blocks.edges),)),
        ]
    )

    def route_rows(fold_id: int, rows: FoldRows):
        upper_trees = trees_by_fold[fold_id]
        n_rows = len(rows.tickets)
        group_row_keys = [np.empty(0, np.int64)]
        for row_idx, node_idx, _ in upper_trees.descents(rows.codes, rows.tickets):
            group_row_keys.append(
                (upper_trees.value[node_idx] * n_rows + row_idx)[
                    upper_trees.feature[node_idx] == BELOW
                ]
            )
        group_row_keys = np.sort(np.concatenate(group_row_keys))
        group_ids, row_idx = np.divmod(
            group_row_keys[np.diff(group_row_keys, prepend=-1) > 0], n_rows
        )
        records = np.rec.fromarrays(
            [rows.tickets, rows.labels, rows.codes.T], dtype=record_dtype
        )
        unique_group_ids, starts = np.unique(group_ids, return_index=True)
        for group_id, indices in zip(unique_group_ids, np.split(row_idx, starts[1:])):
            output_row = dict(
                zip(FOLD_KEY, folds[fold_id]),
                fold=fold_id,
                grove=group_id,
                records=records.take(indices).tobytes(),
            )
            yield {name: [value] for name, value in output_row.items()}

    def grow_subtrees(grove: pa.Table) -> Iterator[Subtrees]:
        rows = np.frombuffer(b"".join(grove["records"].to_pylist()), record_dtype)
        upper_trees = trees_by_fold[first_value(grove, "fold")]
        root_ids = upper_trees.node[
            (upper_trees.feature == BELOW)
            & (upper_trees.value == first_value(grove, "grove"))
        ]
        upper_trees = upper_trees.above(root_ids)
        codes = np.ascontiguousarray(rows["codes"].T)
        is_subtree_root = np.isin(upper_trees.node, root_ids)
        for row_idx, node_idx, weight in upper_trees.descents(codes, rows["ticket"]):
            samples = np.flatnonzero(is_subtree_root[node_idx])
            samples = samples[np.argsort(node_idx[samples], kind="stable")]
            batch_starts = np.unique(
                np.searchsorted(
                    node_idx[samples], node_idx[samples[::SAMPLE_BATCH_SIZE]]
                )
            )
            for batch in np.split(samples, batch_starts)[1:]:
                batch_data = (
                    codes[:, row_idx[batch]],
                    weight[batch],
                    rows["label"][row_idx[batch]],
                )
                yield Subtrees.grow(
                    upper_trees.node[node_idx[batch]], *batch_data, max_depth
                )

    return SubtreeGroups(
        blocks.scan(
            list(trees_by_fold),
            route_rows,
            f"{FOLD_SCHEMA}, fold int, grove long, records binary",
        ),
        grow_subtrees,
    )


def fit_forests(
    rows: DataFrame,
    folds: DataFrame,
    features: Sequence[str],
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> ForestModels:
    """Fit one forest per fold that has training rows. Materialize ``branches`` before using it more than once."""
    spark = rows.sparkSession
    row_hash = _hash_row_key(settings.seed)
    train_df = filter_to_training_months(rows, folds).select(
        "month_end", row_hash, _build_feature_vector(features), "label"
    )
    blocks = TrainingBlocks.store(
        train_df.withColumn("label", col("label").cast("double")),
        folds,
        settings.n_bins,
    )
    if blocks is None:
        scales = f"{SCALE_SCHEMA}, features array<string>, seed long"
        subtrees = f"{FOLD_SCHEMA}, grove long, {BRANCH_COLUMNS}"
        return ForestModels(
            *(
                spark.createDataFrame([], schema)
                for schema in (scales, TRUNK_SCHEMA, subtrees)
            )
        )

    block_size = block_rows(spark)
    n_tasks = TASKS_PER_PARTITION * get_shuffle_partitions(spark)
    batches = list(
        _iter_root_batches(blocks.folds, settings.n_trees, NODE_WEIGHT * block_size)
    )
    batch_tables = []
    n_nodes = 0
    scales = pd.DataFrame(blocks.folds)
    for roots in batches:
        nodes = _grow_trunks(
            blocks, roots, settings.max_depth, NODE_WEIGHT * block_size
        )
        nodes, n_nodes = _assign_subtree_groups(
            nodes, n_nodes, ROW_WEIGHT * block_size, n_tasks
        ), n_nodes + len(nodes)
        upper_trees = _pandas_to_spark(spark, nodes.join(scales, "fold"), TRUNK_SCHEMA)
        subtree_groups = _build_subtree_groups(blocks, nodes, settings.max_depth)
        tables = upper_trees, subtree_groups.branches(n_tasks)
        # Keep only one batch of upper trees in driver memory at a time.
        batch_tables.append(
            tables if len(batches) == 1 else [materialize(table) for table in tables]
        )
    metadata_cols = {
        "features": name_array(features),
        "seed": lit(settings.seed).cast("long"),
    }
    scales = _pandas_to_spark(spark, scales, SCALE_SCHEMA).withColumns(metadata_cols)
    upper_trees, subtrees = (
        reduce(DataFrame.unionByName, tables) for tables in zip(*batch_tables)
    )
    return ForestModels(
        scales, upper_trees, subtrees, subtree_groups if len(batches) == 1 else None
    )


def _route_to_subtree_groups(block: pa.Table, stored: pa.Table) -> dict | None:
    """Emit each row once per subtree group it reaches, with the subtree roots reached in that group.

    The ``votes`` of upper-tree leaves are assigned to group -1. If the row hash column ``ticket`` is present,
    each row skips the trees whose bootstrap sample includes it.
    """
    upper_trees = UpperTrees(
        *(
            column.to_numpy()
            for column in stored.sort_by("node").select(UpperTrees._fields).columns
        )
    )
    codes = trees.to_sortable_codes(stack_arrays(block["point"]))
    row_idx, node_idx, _ = map(np.concatenate, zip(*upper_trees.descents(codes.T)))
    if "ticket" in block.column_names:
        is_out_of_bag = (
            trees.bootstrap_counts(
                block["ticket"].to_numpy()[row_idx], upper_trees.node[node_idx]
            )
            == 0
        )
        if not is_out_of_bag.any():
            return None
        row_idx, node_idx = row_idx[is_out_of_bag], node_idx[is_out_of_bag]
    group_ids = np.where(upper_trees.feature == BELOW, upper_trees.value, -1)[node_idx]
    order = np.lexsort([group_ids, row_idx])
    row_idx, node_idx, group_ids = row_idx[order], node_idx[order], group_ids[order]
    starts = np.flatnonzero(
        np.diff(row_idx, prepend=-1) | np.diff(group_ids, prepend=0)
    )
    subtree_idx = np.flatnonzero(group_ids >= 0)
    offsets = np.append(np.searchsorted(subtree_idx, starts), len(subtree_idx)).astype(
        np.int32
    )
    return {name: block[name].take(row_idx[starts]) for name in PANEL_KEY} | {
        "grove": group_ids[starts],
        "codes": pa.array(codes.view(f"V{codes[0].nbytes}").ravel().tolist()).take(
            row_idx[starts]
        ),
        "reached": pa.ListArray.from_arrays(
            offsets, upper_trees.node[node_idx[subtree_idx]]
        ),
        "votes": np.add.reduceat(upper_trees.value[node_idx] * (group_ids < 0), starts),
        # In a very small fold, a tree's bootstrap sample can be empty. Such a tree has no root and does not vote.
        "n_trees": np.bincount(row_idx)[row_idx[starts]],
    }


def _deserialize_branches(stored: pa.Table) -> Iterator[Subtrees]:
    for arrays in zip(*stored.select(Subtrees._fields).columns):
        yield Subtrees(
            *map(np.frombuffer, (values.as_py() for values in arrays), BRANCH_TYPES)
        )


def _predict_subtree_group(
    grove: pa.Table, subtree_batches: Iterable[Subtrees]
) -> pa.Table:
    root_lists = grove["reached"].combine_chunks()
    votes = grove["votes"].to_numpy().copy()
    codes = (
        np.frombuffer(b"".join(grove["codes"].to_numpy()), np.int32)
        .reshape(grove.num_rows, -1)
        .T
    )
    order = np.argsort(root_lists.flatten().to_numpy())
    row_idx = pc.list_parent_indices(root_lists).to_numpy()[order]
    root_ids = root_lists.flatten().to_numpy()[order]
    for subtrees in subtree_batches:
        batch = slice(
            *np.searchsorted(root_ids, [subtrees.tops[0], subtrees.tops[-1] + 1])
        )
        np.add.at(
            votes,
            row_idx[batch],
            subtrees.predict(root_ids[batch], codes[:, row_idx[batch]]).astype(
                np.int64
            ),
        )
    return grove.append_column("all_votes", [votes])


def _with_votes(routed_df: DataFrame, forests: ForestModels) -> DataFrame:
    """Add ``all_votes`` to each routed row.

    Newly grown subtrees are not shuffled because they are many times larger than their training rows.
    """
    if forests.groves is None:
        cogrouped, get_subtrees = (
            CogroupedTables(routed_df, forests.branches, SUBTREE_GROUP_KEY).split_left(
                PANEL_KEY
            ),
            _deserialize_branches,
        )
    else:
        cogrouped = (
            CogroupedTables(routed_df, forests.groves.rows, ["grove"])
            .split_left(PANEL_KEY)
            .in_turn()
        )
        get_subtrees = forests.groves.grow

    def predict_group(grove: pa.Table, source: pa.Table) -> pa.Table:
        return _predict_subtree_group(
            grove, get_subtrees(source) if source.num_rows else []
        )

    return cogrouped.extend_left(predict_group, "all_votes long")


def score_forests(
    rows: DataFrame, forests: ForestModels, out_of_bag: bool = False
) -> DataFrame:
    """Add ``prediction`` to rows that carry a fold key. Rows whose fold has no forest are dropped.

    Fully grown trees memorize their training data. With ``out_of_bag``, a training row is therefore scored only by
    the trees whose bootstrap sample excludes it (about 37% of them), and is dropped if there are none.
    """
    metadata = next(iter(forests.scales.collect()), None)
    hash_cols = [_hash_row_key(metadata.seed)] if metadata and out_of_bag else []
    features_df = rows.select(
        *FOLD_KEY,
        *PANEL_KEY,
        _build_feature_vector(metadata.features if metadata else []),
        *hash_cols,
    )
    blocks = CogroupedTables(features_df, forests.trunks, FOLD_KEY).split_left(
        PANEL_KEY, weight=ROW_WEIGHT
    )
    routed_df = materialize(
        blocks.apply(
            _route_to_subtree_groups,
            f"security_id string, month_end date, {ROUTED_ROW_SCHEMA}",
        )
    )
    votes_df = _with_votes(routed_df, forests)
    # Votes are integers, so identical rows get exactly the same prediction on every run.
    totals = votes_df.groupBy(*FOLD_KEY, *PANEL_KEY).agg(
        F.sum("all_votes").alias("votes"), F.max("n_trees").alias("n_trees")
    )
    totals = totals.join(
        broadcast(forests.scales.select(*FOLD_KEY, "low", "high")), list(FOLD_KEY)
    )
    prediction = f"least(high, low + (high - low) * (votes / n_trees / {MAX_LABEL})) as prediction"
    return rows.join(
        totals.selectExpr(*FOLD_KEY, *PANEL_KEY, prediction), [*FOLD_KEY, *PANEL_KEY]
    )


def forecast_forest(
    rows: DataFrame,
    folds: DataFrame,
    features: Sequence[str],
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Fit a forest for each fold and score the fold's test month."""
    return score_forests(
        get_test_rows(rows, folds), fit_forests(rows, folds, features, settings)
    )
