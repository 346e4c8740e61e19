"""Self-join documents on the Jaccard similarity of their word n-gram sets, using MinHash LSH banding.

1. Identical texts are deduplicated into one node, which stores their row count.
2. Nodes are shuffled on their band hashes. Two nodes that share a bucket are a candidate pair.
3. Pairs are never materialized, as a bucket of near-duplicates has quadratically many. Nodes are partitioned into
   blocks of bounded size, with similar nodes co-located, and blocks that share a bucket are paired. Each candidate
   pair belongs to exactly one block pair, where it is verified on the full n-gram sets.
4. A block pair emits one row per linked node: its link count and one node that it is connected to. These rows
   give the link totals and the clusters.

Buckets are never truncated. For nodes in large buckets, two exact optimizations prune most block pairs:

- They are compared only if they also share a rare n-gram, as linked texts must. Boilerplate common to a third of
  the corpus therefore yields no candidates, and a large bucket splits into groups of near-duplicates.
- A group that spans several blocks is compared with its centre, the n-grams that most of its members have. Members
  close enough are provably linked to one another: they form a core, whose links are counted without pairwise checks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.llm.batches import make_text_udf
from claimbook.llm.columns import (
    nest_document,
    null_to_empty,
    unnest_document,
    to_valid_utf8,
)
from claimbook.llm.components import connected_components
from claimbook.llm.ngrams import NGrams
from claimbook.llm.rare_ngrams import rare_ngrams
from claimbook.operators.joins import lookup_join
from claimbook.operators.key_filter import split_by_keys
from claimbook.scratch import stage_as_parquet

# Members sampled to estimate a group's centre. Any centre gives the same links; a good one saves more work.
_CENTRE_SAMPLE_SIZE = 9
# A bucket or group is large above this fraction of a block. This affects how links are found, not the result.
_LARGE_GROUP_SHARE = 1 / 8
# Sentinel `side` for nodes of large buckets that need no mutual comparison. Other sides are non-negative core ids.
_OVERSIZED_GROUP = -1


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and search parameters for the Jaccard join.

    Texts are linked if their sets of lower-cased `ngram_words`-word n-grams have a Jaccard similarity of at least
    `threshold`. A pair exactly at the threshold is found with probability `recall`, and a more similar pair with
    higher probability, using at most `max_hashes` MinHash values. A block holds about `block_texts` texts or
    `block_bytes` bytes, whichever is reached first; these two affect memory and speed, not the result.
    """

    threshold: float = 0.8
    ngram_words: int = 5
    recall: float = 0.9999
    max_hashes: int = 288
    block_texts: int = 1024
    block_bytes: int = 4 << 20

    def banding(self) -> tuple[int, int]:
        """Return the most selective (number of bands, rows per band) that reaches `recall`."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("Similarity needs 0 < threshold <= 1 and 0 < recall < 1")
        for rows_per_band in range(self.max_hashes, 0, -1):
            for n_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - (1 - self.threshold**rows_per_band) ** n_bands >= self.recall:
                    return n_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
        )


def jaccard_join(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `class_id`, `class_size` and `n_links` for each input row.

    `n_links` is the number of other rows whose text is similar enough, including exact duplicates. A cluster is a
    connected component of linked rows, and `class_id` is its lowest `doc_id`, or null if all its ids are null.

    A text shorter than `ngram_words` is a single n-gram, so it is linked only to texts with the same words; null,
    empty and blank texts are equivalent. Rows with null or duplicate ids are treated like any other. Other columns
    are ignored. Invalid UTF-8 bytes are read as U+FFFD.
    """
    signatures = stage_as_parquet(_compute_signatures(documents, similarity))
    clusters = _build_clusters(documents, signatures, similarity)
    return lookup_join(
        signatures.select("doc_id", "digest"), clusters, ["digest"]
    ).select(
        "doc_id",
        F.coalesce("leader.doc_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row per `jaccard_join` cluster, one with the lowest `doc_id`, preserving all columns."""
    clusters = stage_as_parquet(
        _build_clusters(
            documents, _compute_signatures(documents, similarity), similarity
        ).select("digest", "leader")
    )
    df = nest_document(documents).withColumn("digest", _digest(F.col("document.text")))
    candidates, singletons = split_by_keys(df, clusters, ["digest"])
    is_leader = (F.col("digest") == F.col("leader.digest")) & F.col(
        "document.doc_id"
    ).eqNullSafe(F.col("leader.doc_id"))
    leaders = (
        lookup_join(candidates, clusters, ["digest"])
        .where(F.isnull("leader") | is_leader)
        .dropDuplicates(["digest"])
    )
    return unnest_document(
        leaders.select("document").union(singletons.select("document"))
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(null_to_empty(text), 256))


def _compute_signatures(documents: DataFrame, similarity: Similarity) -> DataFrame:
    n_bands, rows_per_band = similarity.banding()
    rng = np.random.RandomState(0)
    # Multiplying by an odd number permutes the odd 32-bit hashes. Even hashes, especially 0, would mix poorly.
    permutations = rng.randint(
        1 << 32, size=n_bands * rows_per_band, dtype=np.uint32
    ) | np.uint32(1)
    band_multipliers = rng.randint(
        1 << 64, size=(n_bands, rows_per_band), dtype=np.uint64
    ) | np.uint64(1)

    def compute_band_hashes(texts: pa.Array) -> pa.Array:
        ngrams = NGrams(pc.utf8_lower(texts), similarity.ngram_words)
        hashes = ngrams.hashes() | np.uint32(1)
        minhashes = np.column_stack(
            [
                np.minimum.reduceat(hashes * multiplier, ngrams.bounds[:-1])
                for multiplier in permutations
            ]
        )
        band_hashes = (
            (minhashes.reshape(-1, n_bands, rows_per_band) * band_multipliers)
            .sum(axis=2)
            .view(np.int64)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * n_bands, band_hashes.ravel()
        )

    text = null_to_empty("text")
    signature_udf = make_text_udf(
        documents.sparkSession, compute_band_hashes, "array<long>"
    )
    return documents.select(
        "doc_id",
        _digest(text).alias("digest"),
        F.octet_length(text).alias("size"),
        signature_udf(text).alias("bands"),
    )


def _build_clusters(
    documents: DataFrame, signatures: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return `digest`, `n_links`, `class_size` and the cluster `leader` for each text with a duplicate or a link."""
    nodes = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("size").alias("size"),
        F.first("bands").alias("bands"),
    )
    nodes = stage_as_parquet(nodes.withColumn("node", F.monotonically_increasing_id()))
    links = stage_as_parquet(_find_links(documents, nodes, similarity))

    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    members = nodes.join(link_counts, "node", "left").join(
        connected_components(links.select("node", "joined")), "node", "left"
    )
    members = members.select(
        "digest",
        "doc_id",
        "copies",
        (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("root"),
    )
    members = stage_as_parquet(members.where(F.col("n_links") > 0))
    leader = F.min(F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "digest"))
    leaders = members.groupBy("root").agg(
        leader.alias("leader"), F.sum("copies").alias("class_size")
    )
    return lookup_join(members, leaders, ["root"]).select(
        "digest", "n_links", "class_size", "leader"
    )


def _find_links(
    documents: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return rows of `node`, a partial `n_links` count, and `joined`, a node in the same connected component."""
    postings = nodes.select("node", "size", F.explode("bands").alias("band"))
    buckets = postings.groupBy("band").agg(
        F.min("node").alias("home"),
        F.count("*").alias("n_nodes"),
        _is_large_group(similarity).alias("is_large"),
    )
    buckets = buckets.where(F.col("n_nodes") > 1).drop("n_nodes")
    postings = stage_as_parquet(
        lookup_join(postings.drop("size"), buckets, ["band"], "inner")
    )

    # Similar texts usually share their lowest candidate node (`home`), so partitioning on it yields few block pairs.
    partition_keys = postings.groupBy("node").agg(
        F.min("home").alias("home"), F.bool_or("is_large").alias("is_crowded")
    )
    keyed_nodes = stage_as_parquet(partition_keys.join(nodes.drop("doc_id"), "node"))
    texts = documents.select(
        _digest(F.col("text")).alias("digest"), to_valid_utf8("text").alias("text")
    )
    candidates = stage_as_parquet(
        split_by_keys(texts, keyed_nodes, ["digest"])[0]
        .dropDuplicates(["digest"])
        .join(keyed_nodes, "digest")
    )

    large_bucket_nodes = candidates.where("is_crowded")
    rare = stage_as_parquet(
        rare_ngrams(large_bucket_nodes, similarity.ngram_words, similarity.threshold)
    )
    regrouped_nodes = stage_as_parquet(
        _regroup_by_rare_ngrams(large_bucket_nodes, rare, similarity)
    )

    large_group_nodes = regrouped_nodes.where(F.isnull("lot")).join(
        large_bucket_nodes.select("node", "copies", "text"), "node"
    )
    cores = stage_as_parquet(_find_core_nodes(large_group_nodes, similarity))
    core_totals = cores.groupBy("core").agg(
        F.min("node").alias("joined"), F.sum("copies").alias("total")
    )
    core_links = lookup_join(cores, core_totals, ["core"]).select(
        "node", "joined", F.col("total") - F.col("copies")
    )

    block_assignments = stage_as_parquet(
        _assign_blocks(keyed_nodes, regrouped_nodes, cores, similarity)
    )
    replicated_nodes = _visits(postings, rare, block_assignments).join(
        candidates.select("node", "copies", "bands", "text"), "node"
    )
    pair_key = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    block_pairs = (
        replicated_nodes.withColumns(pair_key).drop("other").groupBy(*pair_key)
    )

    def verify(block_pair: pa.Table) -> pa.Table:
        return _verify_block_pair(block_pair, similarity)

    return block_pairs.applyInArrow(
        verify, "node long, joined long, n_links long"
    ).union(core_links)


def _block_share(similarity: Similarity) -> Column:
    return F.greatest(
        F.col("size") / similarity.block_bytes, F.lit(1 / similarity.block_texts)
    )


def _is_large_group(similarity: Similarity) -> Column:
    return F.sum(_block_share(similarity)) > _LARGE_GROUP_SHARE


def _block_counts(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    return nodes.groupBy("home").agg(
        F.ceil(F.sum(_block_share(similarity))).alias("n_blocks")
    )


def _block_id(number: Column) -> Column:
    """Hash the partition key `home`, salted with `number` modulo `n_blocks`, into a block id."""
    return F.xxhash64("home", F.pmod(number, F.col("n_blocks")))


def _regroup_by_rare_ngrams(
    large_bucket_nodes: DataFrame, rare: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each large-bucket `node` with its `size` and a new partition key, `home`.

    A node's group (`kin`) is the lowest node with one of its rarest n-grams. A large group gets its own key. Small
    groups with the same original key share a new one, and `lot` keeps each of them within a single block.
    """
    group_ids = (
        rare.where("is_rarest").groupBy("node").agg(F.min("lowest").alias("kin"))
    )
    members = large_bucket_nodes.select("node", "home", "size").join(
        group_ids, "node", "left"
    )
    members = members.withColumn("kin", F.coalesce("kin", "node"))
    size_flags = members.groupBy("kin").agg(
        _is_large_group(similarity).alias("is_large")
    )
    partition_key = F.when(F.col("is_large"), F.col("kin")).otherwise(
        -1 - F.col("home")
    )
    small_group_id = F.when(~F.col("is_large"), F.col("kin"))
    return lookup_join(members, size_flags, ["kin"]).select(
        "node", "size", partition_key.alias("home"), small_group_id.alias("lot")
    )


def _assign_blocks(
    keyed_nodes: DataFrame,
    regrouped_nodes: DataFrame,
    cores: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return each `node` with its `block`, `is_crowded` flag and `core`. A core shares no block with other nodes."""
    new_keys = regrouped_nodes.select("node", "lot", F.col("home").alias("new_home"))
    nodes = keyed_nodes.select("node", "home", "size", "is_crowded").join(
        new_keys, "node", "left"
    )
    nodes = nodes.join(cores.select("node", "core"), "node", "left")
    nodes = nodes.withColumn("home", F.xxhash64(F.coalesce("new_home", "home"), "core"))
    block = _block_id(F.xxhash64(F.coalesce("lot", "node"))).alias("block")
    return lookup_join(nodes, _block_counts(nodes, similarity), ["home"]).select(
        "node", block, "is_crowded", "core"
    )


def _find_core_nodes(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `core`, `node` and `copies` for nodes near the centre of a group that spans several blocks."""
    members = lookup_join(
        nodes,
        stage_as_parquet(_block_counts(nodes, similarity).where(F.col("n_blocks") > 1)),
        ["home"],
        "inner",
    )
    rank = F.row_number().over(Window.partitionBy("home").orderBy("node"))
    sample = members.withColumn("rank", rank).where(
        F.col("rank") <= _CENTRE_SAMPLE_SIZE
    )
    sample = sample.where((F.col("rank") - 1) * F.col("size") <= similarity.block_bytes)
    sample = sample.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    columns = [F.col("home").alias("core"), "node", "copies", "text"]
    blocks = members.select(
        *columns,
        _block_id(F.xxhash64("node")).alias("block"),
        F.lit(False).alias("votes"),
    )
    blocks = blocks.union(
        sample.select(*columns, _block_id(F.col("number")), F.lit(True))
    )

    def select_core(block: pa.Table) -> pa.Table:
        return block.select(["core", "node", "copies"]).filter(
            _is_near_centre(block, similarity)
        )

    return blocks.groupBy("block").applyInArrow(
        select_core, "core long, node long, copies long"
    )


def _is_near_centre(block: pa.Table, similarity: Similarity) -> np.ndarray:
    """Return a mask of the members close enough to the sample's centre that any two of them are linked.

    Given a centre of c n-grams, suppose two texts are missing m1 and m2 of them and have e1 and e2 extra n-grams.
    Their similarity is at least (c - m1 - m2) / (c + e1 + e2), which exceeds the threshold t if
    m + t * e < (1 - t) * c / 2 for both.
    """
    is_sample = block["votes"].to_numpy()
    threshold = similarity.threshold
    ngram_sets, n_distinct = _ngram_sets(
        block["text"].combine_chunks(), similarity.ngram_words
    )
    in_centre = (
        2 * np.bincount(ngram_sets.filter(is_sample).flatten(), minlength=n_distinct)
        > is_sample.sum()
    )
    n_shared = _count_marked(ngram_sets, in_centre)
    centre_size = in_centre.sum()
    distance = (
        centre_size
        - n_shared
        + threshold * (ngram_sets.value_lengths().to_numpy() - n_shared)
    )
    return ~is_sample & (distance < (1 - threshold) * centre_size / 2)


def _visits(postings: DataFrame, rare: DataFrame, dealt: DataFrame) -> DataFrame:
    """Return each `node` and its `block`, once for every `other` block that holds one of its candidates.

    Two nodes are candidates if they share a band or rare n-gram bucket, unless both have the same non-null `side`
    in that bucket. `dealt` holds the block assignments from `_assign_blocks`.
    """
    band_side = F.when(F.col("is_crowded"), _OVERSIZED_GROUP)
    ngram_side = F.coalesce("core", F.when(~F.col("is_rarest"), _OVERSIZED_GROUP))
    by_band = postings.join(dealt, "node").select(
        "node", "block", F.lit(True), "band", band_side
    )
    by_ngram = rare.join(dealt, "node").select(
        "node", "block", F.lit(False), "ngram", ngram_side
    )
    bucket_keys = ["is_band", "hash"]
    entries = stage_as_parquet(
        by_band.union(by_ngram).toDF("node", "block", *bucket_keys, "side")
    )

    bucket_blocks = entries.select(*bucket_keys, "side", "block").distinct()
    sides = bucket_blocks.select(*bucket_keys, "side").distinct()
    candidate_blocks = lookup_join(
        bucket_blocks.toDF(*bucket_keys, "other_side", "other"),
        sides,
        bucket_keys,
        "inner",
    )
    candidate_blocks = candidate_blocks.where(
        F.coalesce(F.col("side") != F.col("other_side"), F.lit(True))
    )
    node_block_pairs = lookup_join(
        entries, candidate_blocks, [*bucket_keys, "side"], "inner", match_nulls=True
    )
    return node_block_pairs.select("node", "block", "other").distinct()


def _verify_block_pair(block_pair: pa.Table, similarity: Similarity) -> pa.Table:
    """Verify the candidate pairs between two blocks, or within a block that is paired with itself."""
    block_ids, node_ids, copies = (
        block_pair[name].to_numpy() for name in ("block", "node", "copies")
    )
    bands = pc.list_flatten(block_pair["bands"]).to_numpy().reshape(len(block_pair), -1)
    within_block = block_pair["low"][0] == block_pair["high"][0]
    ngram_sets, n_distinct = _ngram_sets(
        block_pair["text"].combine_chunks(), similarity.ngram_words
    )
    sizes = ngram_sets.value_lengths().to_numpy()

    n_links = np.zeros(len(block_pair), np.int64)
    component_ids = node_ids.copy()
    in_text = np.zeros(n_distinct, bool)
    for i in range(1, len(block_pair)):
        shares_bucket = (bands[:i] == bands[i]).any(axis=1)
        candidates = np.flatnonzero(
            shares_bucket & (within_block | (block_ids[:i] != block_ids[i]))
        )
        if len(candidates) == 0:
            continue
        ngram_ids = ngram_sets[i].values.to_numpy()
        in_text[ngram_ids] = True
        n_shared = _count_marked(ngram_sets.take(candidates), in_text)
        in_text[ngram_ids] = False
        linked = candidates[
            n_shared / (sizes[candidates] + sizes[i] - n_shared) >= similarity.threshold
        ]
        n_links[i] += copies[linked].sum()
        n_links[linked] += copies[i]
        merged_ids = np.unique(component_ids[[i, *linked]])
        component_ids[np.isin(component_ids, merged_ids, kind="sort")] = merged_ids[0]
    return pa.table(
        {"node": node_ids, "joined": component_ids, "n_links": n_links}
    ).filter(n_links > 0)


def _count_marked(ngram_sets: pa.ListArray, is_marked: np.ndarray) -> np.ndarray:
    return np.add.reduceat(
        is_marked[ngram_sets.values.to_numpy()],
        ngram_sets.offsets.to_numpy()[:-1],
        dtype=np.int32,
    )


def _ngram_sets(texts: pa.Array, ngram_words: int) -> tuple[pa.ListArray, int]:
    """Return the distinct n-gram ids of each text and the total number of distinct ids."""
    ngrams = NGrams(pc.utf8_lower(texts), ngram_words)
    ngram_ids = ngrams.numbers()
    n_distinct = int(ngram_ids.max()) + 1
    text_indices, distinct_ids = np.divmod(
        pc.unique(ngrams.owner * n_distinct + ngram_ids).to_numpy(), n_distinct
    )
    return (
        pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), distinct_ids
        ),
        n_distinct,
    )
