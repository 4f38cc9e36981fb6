"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases the edge count or
collects a node's neighbours: each is a min aggregation, which is combined map-side, and a join that splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from funnelcast.llm.joins import skew_join
from funnelcast.sources.scratch import checkpoint

# In this module, every edge points from a ``node`` to a smaller ``parent``.


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_parents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_join(edges, min_parents, "parent", how="left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    joined = skew_join(edges, _get_min_parents(edges), "node")
    return joined.select(
        source_node.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has no other edge."""
    nodes = edges.selectExpr("stack(2, node, true, parent, false) AS (end, has_parent)")
    return (
        nodes.groupBy("end")
        .agg(expr("any(has_parent) AND count(*) > 1 AS inner"))
        .filter("inner")
        .count()
        == 0
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node. That node itself is omitted.

    ``edge_list`` has two integer columns. Direction, duplicates, self-loops and edges with a null endpoint are ignored.
    """
    endpoints = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    edges = checkpoint(edges.filter("node > parent").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``."""
    return skew_join(df, components, "node", how="left").withColumn(
        "component", coalesce("component", "node")
    )
