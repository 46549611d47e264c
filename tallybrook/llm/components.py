"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from tallybrook.llm.corpus import materialize
from tallybrook.operators.joins import join_summary


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest reachable node.

    ``edges`` must have two non-null integer columns. Each component's smallest node is omitted.
    The number of iterations is logarithmic in the longest path. Adjacency lists are never
    collected: each step computes a minimum, which is aggregated map-side, and joins it back.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("component")
    )
    directed_edges = materialize(
        directed_edges.filter("node != component").distinct(), "links"
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(
            _small_star(_large_star(directed_edges)).distinct(), "links"
        )
    return directed_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (node, points)"
    )
    node_stats = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.max("points").alias("points")
    )
    return node_stats.filter("points AND links > 1").count() == 0


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with its minimum neighbour, if that is smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "component")
    joined_df = join_summary(edges, min_neighbours, "component", "left")
    return joined_df.select("node", coalesce("lowest", "component").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return join_summary(edges, _get_min_neighbours(edges), "node").selectExpr(
        "if(component = lowest, node, component) AS node", "lowest AS component"
    )
