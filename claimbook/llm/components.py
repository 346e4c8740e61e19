"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.operators.joins import lookup_join
from claimbook.scratch import stage_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `edges` must have two non-null node columns. Root nodes get no output row. The number of iterations grows
    logarithmically with component size, and no step materializes a node's full adjacency list.
    """
    src, dst = edges.columns
    edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = stage_as_parquet(edges.where(F.col("node") != F.col("root")).distinct())
    while not _has_converged(edges):
        edges = stage_as_parquet(_small_star(stage_as_parquet(_large_star(edges))))
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select("node", F.lit(True).alias("points")).union(
        edges.select("root", F.lit(False))
    )
    return (
        endpoints.groupBy("node")
        .agg((F.bool_or("points") & (F.count("*") > 1)).alias("open"))
        .where("open")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()
