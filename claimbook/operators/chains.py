"""Resolve chains of directed edges to their terminal nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.operators.joins import lookup_join
from claimbook.scratch import checkpoint_dataframe


def resolve_chains(edges_df: DataFrame, node_col: str, successor_col: str) -> DataFrame:
    """Return each node's terminal node (`last`) and the number of hops to reach it (`steps`).

    `edges_df` must have one row per node. A node is terminal if its successor is null or it has no row.
    Both output columns are null if the chain leads to a cycle.

    Pointer jumping doubles the distance covered in each iteration, so a chain of n edges takes about log2(n)
    iterations. Every unresolved acyclic chain has at least one node that resolves in the next iteration,
    so once an iteration resolves none, all remaining nodes are in or lead to a cycle.
    """
    has_successor = F.col(successor_col).isNotNull()
    pointers_df = checkpoint_dataframe(
        edges_df.select(
            node_col,
            F.coalesce(successor_col, node_col).alias("last"),
            has_successor.cast("long").alias("steps"),
            (~has_successor).alias("finished"),
        )
    )
    resolved_df = pointers_df.where("finished")
    unresolved_df = pointers_df.where("NOT finished")
    unresolved_count = unresolved_df.count()
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        lookup_df = resolved_df.where("steps > 0").union(unresolved_df)
        updated_df = checkpoint_dataframe(
            _jump_pointers(unresolved_df, lookup_df, node_col)
        )
        resolved_df = resolved_df.union(updated_df.where("finished"))
        unresolved_df = updated_df.where("NOT finished")
        unresolved_count, previous_count = unresolved_df.count(), unresolved_count
    return resolved_df.drop("finished").unionByName(
        unresolved_df.select(node_col), allowMissingColumns=True
    )


def _jump_pointers(
    unresolved_df: DataFrame, lookup_df: DataFrame, node_col: str
) -> DataFrame:
    """Advance each node's pointer to its target's target. A target missing from `lookup_df` is terminal."""
    targets_df = lookup_df.select(
        F.col(node_col).alias("last"),
        F.struct("last", "steps", "finished").alias("target"),
    )
    return lookup_join(unresolved_df, targets_df, ["last"]).select(
        node_col,
        F.coalesce("target.last", "last").alias("last"),
        (F.col("steps") + F.coalesce("target.steps", F.lit(0))).alias("steps"),
        F.coalesce("target.finished", F.lit(True)).alias("finished"),
    )
