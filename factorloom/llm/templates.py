"""Skip comparisons between pages that share only a template, without losing any similarity links.

Templated pages make the cells of the template's signatures oversized (``crowded``). Among the members of those
cells, a shingle is *rare* if few sets contain it. Two sets with no rare shingle in common differ in all their rare
shingles, so they cannot be similar if each exceeds its half of the differences that the threshold allows. Such
sets are flagged ``aloof`` and are not compared with each other in oversized cells. Prefix filtering preserves
recall: if two flagged sets are similar, their rarest shared shingle is rare and is in both of their
frequency-ordered prefixes, so they are compared in that shingle's small cell.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnull,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from factorloom.llm.documents import coalesce_and_materialize, coalesce_partitions
from factorloom.llm.links import LAST_CELLS
from factorloom.operators.skew import broadcast_if_small, join_skew_aware


def _rare_shingles(crowded_members: DataFrame, most_holders: int) -> DataFrame:
    """Aggregate rare shingles per ``node``: the count unique to it (``n_lonely``) and those ``shared``, rarest first."""
    shingles = crowded_members.select(
        "node", "node.id", "node.content", "tag", explode("item").alias("shingle")
    )
    min_aggs = [F.min(name).alias(name) for name in ("id", "content", "tag")]
    shingle_counts = shingles.groupBy("shingle").agg(
        count("*").alias("n_holders"), *min_aggs
    )
    rare = coalesce_and_materialize(
        shingle_counts.where(col("n_holders") <= most_holders)
    )
    singletons = rare.where("n_holders = 1").select(
        struct("id", "content").alias("node")
    )
    shared_lookup = broadcast_if_small(
        rare.where("n_holders > 1").drop("id", "content")
    )
    shared = join_skew_aware(
        shingles.select("node", "shingle"), shared_lookup, ["shingle"]
    )
    shared = shared.select(
        "node", struct("n_holders", "shingle", "tag").alias("shared")
    )
    aggs = count_if(isnull("shared")).alias("n_lonely"), sort_array(
        collect_list("shared")
    ).alias("shared")
    return (
        shared.unionByName(singletons, allowMissingColumns=True)
        .groupBy("node")
        .agg(*aggs)
    )


def set_apart(
    members: DataFrame, crowded: DataFrame, threshold: Fraction, most_holders: int
) -> DataFrame:
    """Flag ``aloof`` members, add them to the cells of their rarest shingles, and order the ``crowded`` cells last.

    A shingle's cell is the minimum ``tag`` of the sets that contain it. A member whose unique shingles alone
    rule out a match with any other is removed from the ``crowded`` cells.
    """
    assignments = join_skew_aware(
        members.withColumn("cell", explode("cells")), crowded, ["cell"]
    )
    by_node = assignments.groupBy("node", size("item").cast("long").alias("size"))
    crowded_nodes = coalesce_and_materialize(
        by_node.agg(collect_list("cell").alias("crowded"))
    )
    crowded_members = join_skew_aware(
        members, broadcast_if_small(crowded_nodes.select("node")), ["node"]
    )
    stats = crowded_nodes.join(
        coalesce_partitions(_rare_shingles(crowded_members, most_holders)),
        "node",
        "left",
    )

    num, denom = threshold.as_integer_ratio()
    is_prunable = expr(
        f"((n_lonely + size(shared)) * {denom + num} > size * {denom - num}) <=> true"
    )
    # Prefix filter: the prefix is longer than the number of shingles a similar set can lack, so one must match.
    prefix_length = expr(
        f"int(size * {denom - num} div {denom} + 1 - zeroifnull(n_lonely))"
    )
    prefix_cells = when(is_prunable, F.slice("shared.tag", 1, prefix_length)).otherwise(
        array()
    )
    deferred_cells = transform("crowded", lambda cell: cell + LAST_CELLS)
    added = when(
        prefix_length > 0, array_union(prefix_cells, deferred_cells)
    ).otherwise(array())
    stats = coalesce_and_materialize(
        stats.select(
            "node", "crowded", added.alias("added"), is_prunable.alias("aloof")
        )
    )

    cells = coalesce(array_union(array_except("cells", "crowded"), "added"), "cells")
    flagged = join_skew_aware(members, broadcast_if_small(stats), ["node"], "left")
    return flagged.withColumn("cells", cells).drop("crowded", "added")
