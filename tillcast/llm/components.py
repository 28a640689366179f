"""Connected components for graphs of any size and shape, using only joins and aggregations.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014) relink each node to smaller neighbours until every component is a star. The minimum
neighbour is computed by aggregation, so no task collects all neighbours of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.joins import join_lookup
from tillcast.workspace import Scratch


def connected_components(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest id in its component.

    Root nodes have no row of their own. The result is materialised in `scratch`.
    """
    src, dst = (pairs[name] for name in pairs.columns)
    edges = pairs.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = scratch.store(edges.distinct())
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            previous_edges = edges
            edges = scratch.store(step(edges))
            scratch.release(previous_edges)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = join_lookup(
        edges, min_neighbours, ["root"], spread_by="node", copy_all=False
    )
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = join_lookup(
        edges, min_neighbours, ["node"], spread_by="root", copy_all=False
    )
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints = edges.select("node", F.lit(True).alias("hangs")).union(
        edges.select("root", F.lit(False))
    )
    is_unconverged = F.bool_or("hangs") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
