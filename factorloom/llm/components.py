"""Distributed connected components, computed by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Each step is a partial
aggregation and a join whose skewed partitions Spark can split, so there is no limit on node degree.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from factorloom.llm.documents import coalesce_and_materialize, coalesce_partitions
from factorloom.operators.skew import join_skew_aware


def local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for a graph that fits in one task's memory."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _min_parents(edges: DataFrame) -> DataFrame:
    return coalesce_partitions(
        edges.groupBy("child").agg(F.min("parent").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("child", "parent")
    joined = join_skew_aware(edges, grandparents, ["parent"], "left")
    return joined.select("child", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    joined = coalesce_partitions(join_skew_aware(edges, _min_parents(edges), ["child"]))
    child = when(col("parent") == col("lowest"), col("child")).otherwise(col("parent"))
    return joined.select(child.alias("child"), col("lowest").alias("parent")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n_edges")
    )
    return (
        coalesce_partitions(degrees.where("is_child = 1 AND n_edges > 1")).count() == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node. That node itself gets no row.

    ``edges`` must have two non-null columns of the same orderable type. Self-loops and duplicate edges are allowed.
    """
    edges = edges.select(
        greatest(*edges.columns).alias("child"), least(*edges.columns).alias("parent")
    )
    edges = coalesce_and_materialize(edges.where("child != parent").distinct())
    while not _is_forest_of_stars(edges):
        edges = coalesce_and_materialize(
            _small_star(coalesce_and_materialize(_large_star(edges)))
        )
    return edges.toDF("node", "component")
