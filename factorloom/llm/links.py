"""Verify similarity-search candidates, count each row's links, and group linked rows into components.

Rows with identical content are deduplicated into one *node*. A search assigns each node to a few *cells*
(candidate buckets) so that similar nodes share at least one. Each task compares a cell's members with
matrix operations and returns only a count and one edge per member; pairs are never emitted. A pair that
shares several cells is counted in the first.

Cells too large for one task are *oversized*. Members near the centre of such a cell are all linked by the
triangle inequality, so they form a *clique* that is counted without pairwise comparison, whatever its
size. A search may also flag members as ``aloof`` if every linked pair of them also shares an earlier
cell. The rest of the cell is compared exactly, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from factorloom.llm.components import connected_components, local_roots
from factorloom.llm.documents import (
    NULL_ID_SENTINEL,
    coalesce_and_materialize,
    coalesce_partitions,
)
from factorloom.llm.ragged import RaggedArray
from factorloom.operators.blocks import per_group
from factorloom.operators.skew import broadcast_if_small, join_skew_aware, top_per_group
from factorloom.session import materialize

CENTRE_SAMPLE_SIZE = 63
COLUMN_BATCH_SIZE = 2048
# In cells with this id or higher, ``aloof`` members need not be compared with each other.
LAST_CELLS = 2**62


class Similarity(Protocol):
    """Defines when two items (numeric arrays) are similar enough to be linked."""

    def links(self, items: RaggedArray, left: slice, right: slice) -> np.ndarray:
        """Return a boolean adjacency matrix between the ``left`` and ``right`` items."""

    def centre(self, items: RaggedArray) -> np.ndarray:
        """Return an item close to most of ``items``. The choice affects performance but not results."""

    def is_central(self, item: Column, centre: Column) -> Column:
        """Return whether ``item`` is close enough to ``centre`` that any two such items are linked."""


def intersection_sizes(sets: RaggedArray, left: slice, right: slice) -> np.ndarray:
    """Return pairwise intersection sizes between the ``left`` and ``right`` sets. Not valid for self-pairs."""
    order = np.argsort(sets.values)
    values = sets.values[order]
    set_ids = sets.owners()[order]
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = values[1:] == values[:-1]
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    sizes = sets.lengths
    counts = np.zeros((len(sizes[left]), len(sizes[right])), np.int32)
    for start in range(0, columns.max(initial=-1) + 1, COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + COLUMN_BATCH_SIZE]))
        incidence = np.zeros((len(sizes), columns[batch][-1] - start + 1), np.float32)
        incidence[set_ids[batch], columns[batch] - start] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int32)
    return counts


def distinct_nodes(rows: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by non-null ``digest``, with the smallest ``row`` as ``node`` and the row count as ``copies``."""
    grouped = rows.where(col("digest").isNotNull()).groupBy("digest")
    agg_exprs = [
        F.min("row").alias("node"),
        count("*").alias("copies"),
        *(F.first(c).alias(c) for c in carried),
    ]
    return materialize(grouped.agg(*agg_exprs))


def _explode_cells(members_df: DataFrame) -> DataFrame:
    return members_df.withColumn("cell", explode("cells"))


def _find_cliques(
    members_df: DataFrame, oversized_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the nodes near the centre of an oversized cell, with the largest such cell as their ``clique``."""

    def compute_centre(sample):
        return {"centre": [similarity.centre(RaggedArray.from_lists(sample["item"]))]}

    candidates_df = join_skew_aware(_explode_cells(members_df), oversized_df, ["cell"])
    sample_df = top_per_group(
        candidates_df, ["cell"], [xxhash64("node")], CENTRE_SAMPLE_SIZE
    ).select("cell", "item")
    centres_df = per_group(
        sample_df,
        ["cell"],
        compute_centre,
        f"centre {members_df.schema['item'].dataType.simpleString()}",
    )
    candidates_df = join_skew_aware(
        candidates_df,
        broadcast_if_small(coalesce_and_materialize(centres_df)),
        ["cell"],
    )
    central_df = candidates_df.where(similarity.is_central(col("item"), col("centre")))
    largest_cell = F.max(struct("cell_load", "cell"))["cell"]
    return coalesce_and_materialize(
        central_df.groupBy("node", "copies").agg(largest_cell.alias("clique"))
    )


def _assign_tiles(
    assigned_df: DataFrame, oversized_df: DataFrame, capacity: int
) -> DataFrame:
    """Hash-partition oversized cells into blocks and replicate each member to its tiles (pairs of blocks).

    A cell's largest clique is its core. Core members get dedicated blocks that are never compared with each
    other, and so do ``aloof`` members. Blocks are numbered core first, then outer (all others), then ``aloof``.
    """
    aloof_flag = col("aloof") if "aloof" in assigned_df.columns else lit(False)
    assigned_df = assigned_df.withColumn(
        "aloof",
        aloof_flag.eqNullSafe(True) & (col("cell") >= LAST_CELLS) & isnull("clique"),
    )
    group_loads = join_skew_aware(assigned_df, oversized_df, ["cell"]).groupBy(
        "cell", "cell_load", "clique", "aloof"
    )
    group_loads = coalesce_partitions(group_loads.agg(F.sum("load").alias("load")))
    largest_clique = F.max(
        when(col("clique").isNotNull(), struct("load", "clique"))
    ).alias("core")
    aloof_load = F.sum(col("load") * col("aloof").cast("int")).alias("aloof_load")
    cores_df = group_loads.groupBy("cell", "cell_load").agg(largest_clique, aloof_load)
    core_load = coalesce("core.load", lit(0))
    layout_df = cores_df.select(
        "cell",
        col("core.clique").alias("core"),
        ceil(core_load / capacity).alias("n_core"),
        ceil((col("cell_load") - core_load - col("aloof_load")) / capacity).alias(
            "n_outer"
        ),
        ceil(col("aloof_load") / capacity).alias("n_aloof"),
    )
    assigned_df = join_skew_aware(
        assigned_df,
        broadcast_if_small(coalesce_and_materialize(layout_df)),
        ["cell"],
        "left",
    )
    assigned_df = assigned_df.fillna({"n_core": 0, "n_outer": 1, "n_aloof": 0})
    n_core, n_outer, n_aloof = map(col, ("n_core", "n_outer", "n_aloof"))
    in_core = col("clique") == col("core")
    is_aloof = col("aloof") & (n_aloof > 0)

    def select_by_block_type(core, outer, aloof) -> Column:
        return when(in_core, core).when(is_aloof, aloof).otherwise(outer)

    block_id = select_by_block_type(0, n_core, n_core + n_outer) + pmod(
        xxhash64("node"), select_by_block_type(n_core, n_outer, n_aloof)
    )
    first = select_by_block_type(n_core, 0, 0)
    last = n_core + n_outer + select_by_block_type(n_aloof, n_aloof, 0) - 1
    partner_blocks = when(first <= last, sequence(first, last))
    return assigned_df.withColumn("block", block_id).withColumn(
        "partner", explode(partner_blocks)
    )


def _compare_within_tiles(assigned_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the link count and local component root of each node, for every tile in which it has links."""

    def compare_tile(tile):
        if tile.num_rows < 2:
            return None
        nodes = tile["node"].combine_chunks()
        tile = tile.take(
            np.lexsort([nodes.field("content"), nodes.field("id"), tile["is_right"]])
        )
        n_left = tile.num_rows - int(tile["is_right"].to_numpy().sum())
        is_diagonal = tile["first"][0] == tile["second"][0]
        left = slice(0, n_left)
        right = slice(0 if is_diagonal else n_left, tile.num_rows)

        adjacency = similarity.links(RaggedArray.from_lists(tile["item"]), left, right)
        adjacency = np.triu(adjacency, 1) if is_diagonal else adjacency
        left_indices = np.flatnonzero(adjacency.any(axis=1))
        right_indices = np.flatnonzero(adjacency.any(axis=0))
        if not len(left_indices):
            return None
        adjacency = adjacency[left_indices][:, right_indices]
        right_indices = right_indices + right.start
        dedup_keys = RaggedArray.from_lists(
            tile["settled"].take(np.concatenate([left_indices, right_indices]))
        )
        adjacency &= (
            intersection_sizes(
                dedup_keys, slice(0, len(left_indices)), slice(len(left_indices), None)
            )
            == 0
        )

        rows, columns = np.nonzero(adjacency)
        src = left_indices[rows]
        dst = right_indices[columns]
        copies = tile["copies"].to_numpy()
        n_links = np.zeros(tile.num_rows, np.int64)
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        linked_indices = np.flatnonzero(n_links)
        roots = local_roots(tile.num_rows, src, dst)[linked_indices]
        return {
            "node": tile["node"].take(linked_indices),
            "reached": tile["node"].take(roots),
            "n_links": n_links[linked_indices],
        }

    # A pair is counted elsewhere if it shares an earlier cell or a clique. Cliques are encoded as negative ids.
    earlier_cells = F.filter("cells", lambda cell: cell < col("cell"))
    tiles_df = assigned_df.select(
        "cell",
        least("block", "partner").alias("first"),
        greatest("block", "partner").alias("second"),
        (col("block") > col("partner")).cast("byte").alias("is_right"),
        array_compact(array_append(earlier_cells, -1 - col("clique"))).alias("settled"),
        "node",
        "copies",
        "item",
    )
    node_type = assigned_df.schema["node"].dataType.simpleString()
    links_df = per_group(
        tiles_df,
        ["cell", "first", "second"],
        compare_tile,
        f"node {node_type}, reached {node_type}, n_links long",
    )
    return links_df.select("node", "reached", "n_links")


def _find_oversized_cells(members_df: DataFrame, capacity: int) -> DataFrame | None:
    loads_df = (
        _explode_cells(members_df).groupBy("cell").agg(F.sum("load").alias("cell_load"))
    )
    oversized_df = coalesce_and_materialize(loads_df.where(col("cell_load") > capacity))
    return broadcast_if_small(oversized_df) if oversized_df.count() else None


def find_verified_links(
    members_df: DataFrame,
    similarity: Similarity,
    capacity: int,
    prune_cells: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges from ``node`` to ``reached``, with partial ``n_links`` counts to be summed per node.

    ``members_df`` has ``node``, ``copies``, ``item``, ``cells`` (distinct non-negative ids) and ``load``.
    A task processes at most two blocks, each with a load of about ``capacity``. If any cells are oversized,
    ``prune_cells`` is called with the members and those cells, and may update ``cells`` and flag members ``aloof``.
    """
    members_df = coalesce_partitions(materialize(members_df))
    oversized_df = _find_oversized_cells(members_df, capacity)
    if oversized_df is not None and prune_cells:
        members_df = prune_cells(members_df, oversized_df)
        oversized_df = _find_oversized_cells(members_df, capacity)
    if oversized_df is None:
        single_tile_cols = {
            "clique": lit(None).cast("long"),
            "block": lit(0),
            "partner": lit(0),
        }
        return coalesce_partitions(
            materialize(
                _compare_within_tiles(
                    _explode_cells(members_df).withColumns(single_tile_cols), similarity
                )
            )
        )

    cliques_df = _find_cliques(members_df, oversized_df, similarity)
    assigned_df = _explode_cells(
        join_skew_aware(
            members_df, broadcast_if_small(cliques_df.drop("copies")), ["node"], "left"
        )
    )
    tile_links_df = _compare_within_tiles(
        _assign_tiles(assigned_df, oversized_df, capacity), similarity
    )
    totals_df = cliques_df.groupBy("clique").agg(
        F.min("node").alias("reached"), F.sum("copies").alias("size")
    )
    clique_links_df = coalesce_partitions(
        join_skew_aware(cliques_df, coalesce_partitions(totals_df), ["clique"])
    )
    clique_links_df = clique_links_df.selectExpr(
        "node", "reached", "size - copies as n_links"
    )
    return coalesce_partitions(materialize(tile_links_df.unionByName(clique_links_df)))


def with_links(rows: DataFrame, nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add ``n_links`` (the row's degree), ``component`` (the smallest reachable ``row``) and ``component_id``."""
    degrees_df = coalesce_partitions(
        links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    )
    components_df = connected_components(links_df.select("node", "reached"))
    attributes_df = nodes_df.join(degrees_df, "node", "left").join(
        components_df, "node", "left"
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    attributes_df = attributes_df.select(
        "digest",
        n_links.alias("n_links"),
        coalesce("component", "node").alias("component"),
    )
    joined_df = join_skew_aware(rows, attributes_df, ["digest"], "left").fillna(
        {"n_links": 0}
    )
    joined_df = joined_df.withColumn("component", coalesce("component", "row"))
    return joined_df.withColumn(
        "component_id", nullif("component.id", lit(NULL_ID_SENTINEL))
    )
