"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, long chains shrink geometrically, and a node's neighbours are only ever aggregated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.operators.joins import join_skewed_to_aggregate, union_by_name
from stockwright.sources.scratch import materialize, release


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column edge list, labelling components by their smallest node."""
    edges = _materialize_edges(edge_list, *edge_list.columns)
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            previous_edges, edges = edges, step(edges)
            release(previous_edges)
    roots = edges.select(F.col("low").alias("high"), "low").distinct()
    return union_by_name([edges, roots]).toDF("node", "component")


def _materialize_edges(
    df: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    canonical_edges = df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return materialize(canonical_edges.where(F.col("high") != F.col("low")).distinct())


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = join_skewed_to_aggregate(
        edges, _find_min_neighbours(edges, "low"), "low"
    )
    return _materialize_edges(edges_with_min, "high", F.coalesce("lowest", "low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = join_skewed_to_aggregate(
        edges, _find_min_neighbours(edges, "high"), "high"
    )
    src = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(F.col("low"))
    return _materialize_edges(edges_with_min, src, "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_inner = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .where("is_inner")
        .count()
        == 0
    )
