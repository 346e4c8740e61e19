"""Partition documents into evenly sized shards, co-locating linked documents using balanced label propagation.

Documents are initially assigned to shards by hash. In each pass, a linked document proposes a move to the shard
containing most of its neighbours, and each shard accepts the highest-gain moves within its capacity. Adjacent
documents never move in the same pass, so every pass reduces the edge cut. Unlinked documents do not count towards
capacity; they are used to rebalance the shards at the end.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.llm.columns import nest_document
from claimbook.operators.joins import lookup_join
from claimbook.operators.ranking import with_running_totals
from claimbook.scratch import stage_as_parquet

# A document is large if fewer than this many of its size would fill a shard. This also bounds how many are large.
_LARGE_DOCS_PER_SHARD = 16
# Rebalancing repeats with progressively smaller documents until every shard is within this tolerance of its target.
_LEVELLING_PASSES, _EVEN_ENOUGH = 3, 0.001


def group_links(documents: DataFrame, group_key: Column) -> DataFrame:
    """Build edges (`source`, `target`) from each document to the minimum id with its `group_key`, skipping null keys."""
    members = documents.select(
        F.col("doc_id").alias("source"), group_key.alias("group")
    )
    representatives = members.groupBy("group").agg(F.min("source").alias("target"))
    return (
        lookup_join(members, representatives, ["group"])
        .where(F.col("source") != F.col("target"))
        .drop("group")
    )


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    n_shards: int,
    slack: float = 0.05,
    max_passes: int = 20,
) -> DataFrame:
    """Assign each document a zero-based `shard` and `slot` within it. Requires `doc_id` and `size` columns.

    `links` contains undirected edges as `source` and `target` ids. During label propagation, a shard may exceed
    the mean load by the fraction `slack`; iteration stops when no document can move or after `max_passes`.
    Shards are then rebalanced to within the size of a few of the moved documents, even if that cuts edges.
    Slots are contiguous and ordered by id.

    All rows and columns are preserved, except that existing `shard` and `slot` columns are replaced. A null size
    is treated as 0. Rows with the same id share its edges, and rows with a null id have none. Edges are
    deduplicated; self-loops and edges to null or unknown ids are ignored.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    df = nest_document(documents.drop("shard", "slot")).select(
        "document",
        F.col("document.doc_id").alias("node"),
        F.zeroifnull("document.size").cast("long").alias("size"),
    )
    mean_load = (df.agg(F.sum("size")).first()[0] or 0) / n_shards
    initial_shard = F.pmod(F.xxhash64("node"), n_shards).cast("int")

    valid_links = links.where(F.col("source") != F.col("target"))
    edges = (
        valid_links.select("source", "target")
        .union(valid_links.select("target", "source"))
        .toDF("node", "neighbour")
    )
    edges = stage_as_parquet(edges.distinct())
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    nodes = df.groupBy("node").agg(F.sum("size").alias("size")).join(degrees, "node")
    nodes = stage_as_parquet(nodes.withColumn("shard", initial_shard))
    for _ in range(max_passes):
        moves = _select_moves(
            nodes,
            edges,
            [
                (1 + slack) * mean_load - load
                for load in _shard_loads(nodes, "shard", n_shards)
            ],
        )
        if moves.isEmpty():
            break
        nodes_with_moves = nodes.join(moves.select("node", "wanted"), "node", "left")
        nodes = stage_as_parquet(
            nodes_with_moves.withColumn("shard", F.coalesce("wanted", "shard")).drop(
                "wanted"
            )
        )

    assigned = lookup_join(df, nodes.drop("size"), ["node"]).withColumn(
        "shard", F.coalesce("shard", initial_shard)
    )
    assigned = stage_as_parquet(
        assigned.withColumn("row", F.monotonically_increasing_id())
    )
    rebalanced = _rebalance_shards(assigned, n_shards, mean_load)
    numbered = with_running_totals(
        rebalanced, ["shard"], [F.col("node"), F.col("row")], {"place": F.lit(1)}
    )
    return numbered.select("document.*", "shard", (F.col("place") - 1).alias("slot"))


def _shard_loads(df: DataFrame, shard_column: str, n_shards: int) -> list[int]:
    loads = dict(df.groupBy(shard_column).sum("size").collect())
    return [loads.get(shard_id, 0) for shard_id in range(n_shards)]


def _select_moves(
    nodes: DataFrame, edges: DataFrame, free_capacity: list[float]
) -> DataFrame:
    """Select the nodes to move in one label propagation pass, with the target shard in `wanted`."""
    neighbours = nodes.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("wanted")
    )
    neighbour_counts = (
        lookup_join(edges, neighbours, ["neighbour"], "inner")
        .groupBy("node", "wanted")
        .count()
        .join(nodes, "node")
    )
    target_capacity = F.get(F.lit(free_capacity), "wanted")
    best_target = F.max(
        F.when(
            F.col("size") <= target_capacity,
            F.struct("count", F.xxhash64("node", "wanted"), "wanted"),
        )
    )
    internal_degree = F.zeroifnull(
        F.max(F.when(F.col("wanted") == F.col("shard"), F.col("count")))
    )
    proposals = neighbour_counts.groupBy("node", "size").agg(
        best_target["wanted"].alias("wanted"),
        (best_target["count"] - internal_degree).alias("gain"),
    )
    proposals = stage_as_parquet(proposals.where(F.col("gain") > 0))
    if proposals.isEmpty():
        return proposals

    priority = F.struct("gain", F.xxhash64("node"), "node")
    conflicts = lookup_join(
        edges, proposals.select("node", priority.alias("own")), ["node"], "inner"
    )
    conflicts = lookup_join(
        conflicts,
        proposals.select(F.col("node").alias("neighbour"), priority.alias("theirs")),
        ["neighbour"],
    )
    deferred_nodes = (
        conflicts.where(F.col("own") < F.col("theirs")).select("node").distinct()
    )
    moves = stage_as_parquet(proposals.join(deferred_nodes, "node", "left_anti"))
    if all(
        requested <= max(available, 0)
        for requested, available in zip(
            _shard_loads(moves, "wanted", len(free_capacity)), free_capacity
        )
    ):
        return moves
    ranked_moves = with_running_totals(
        moves, ["wanted"], [F.desc("gain"), F.col("node")], {"admitted": F.col("size")}
    )
    return stage_as_parquet(ranked_moves.where(F.col("admitted") <= target_capacity))


def _rebalance_shards(df: DataFrame, n_shards: int, mean_load: float) -> DataFrame:
    """Rebalance shards by assigning the few large documents individually, then redistributing the small ones."""
    is_large = F.col("size") > mean_load / _LARGE_DOCS_PER_SHARD
    small_docs = df.where(~is_large)
    linked_loads = _shard_loads(
        small_docs.where(F.isnotnull("degree")), "shard", n_shards
    )
    large_docs, large_doc_loads = _assign_large_documents(
        df.where(is_large), linked_loads, mean_load * n_shards
    )

    target_load = _target_shard_load(large_doc_loads, mean_load * n_shards, n_shards)
    for _ in range(_LEVELLING_PASSES):
        imbalances = [
            load - max(target_load - reserved, 0.0)
            for load, reserved in zip(
                _shard_loads(small_docs, "shard", n_shards), large_doc_loads
            )
        ]
        if max(map(abs, imbalances)) <= _EVEN_ENOUGH * mean_load:
            break
        small_docs = stage_as_parquet(_redistribute_surplus(small_docs, imbalances))
    return small_docs.unionByName(large_docs)


def _assign_large_documents(
    large_docs: DataFrame, linked_loads: Sequence[int], total_size: float
) -> tuple[DataFrame, list[int]]:
    """Return the large documents with their final shard assignments, and their total size per shard.

    Linked documents keep their current shard if they fit. The rest go to the least-loaded shard, largest first.
    """
    n_shards = len(linked_loads)
    documents = large_docs.select("size", "row", "shard", "degree").collect()
    target_load = _target_shard_load(
        [document.size for document in documents], total_size, n_shards
    )
    documents.sort(
        key=lambda document: (
            document.size <= target_load,
            not document.degree,
            -document.size,
            document.row,
        )
    )
    loads, shard_by_row_id = [0] * n_shards, {}
    for size, row_id, shard, degree in documents:
        if not degree or loads[shard] + size > target_load:
            shard = min(
                range(n_shards),
                key=lambda shard_id: loads[shard_id] + linked_loads[shard_id],
            )
        loads[shard] += size
        shard_by_row_id[row_id] = shard
    shard_map = F.from_json(F.lit(json.dumps(shard_by_row_id)), "map<string, int>")
    return large_docs.withColumn("shard", shard_map[F.col("row").cast("string")]), loads


def _target_shard_load(
    item_sizes: Sequence[int], total_size: float, n_shards: int
) -> float:
    """Return the mean load of the remaining shards after giving each item that exceeds it a dedicated shard."""
    for size in sorted(item_sizes, reverse=True)[: n_shards - 1]:
        if size > total_size / n_shards:
            total_size = total_size - size
            n_shards = n_shards - 1
    return total_size / n_shards


def _redistribute_surplus(df: DataFrame, imbalances: Sequence[float]) -> DataFrame:
    """Move documents from overloaded to underloaded shards, lowest degree and smallest size first.

    Prefix sums map the surpluses and deficits to intervals on the same axis. Each surplus document moves to the
    shard whose deficit interval contains the document's midpoint.
    """
    surplus_bounds = F.lit(
        [0.0, *accumulate(max(imbalance, 0.0) for imbalance in imbalances)]
    )
    deficit_ends = F.lit(
        [
            *accumulate(max(-imbalance, 0.0) for imbalance in imbalances[:-1]),
            float("inf"),
        ]
    )

    sort_order = [
        F.asc_nulls_first("degree"),
        F.col("size"),
        F.col("node"),
        F.col("row"),
    ]
    ranked_docs = with_running_totals(
        df, ["shard"], sort_order, {"so_far": F.col("size")}
    )
    midpoint = F.get(surplus_bounds, "shard") + F.col("so_far") - F.col("size") / 2
    is_surplus = midpoint < F.get(surplus_bounds, F.col("shard") + 1)
    target_shard = F.size(F.filter(deficit_ends, lambda end: end <= midpoint))
    return ranked_docs.withColumn(
        "shard", F.when(is_surplus, target_shard).otherwise(F.col("shard"))
    ).drop("so_far")
