import random
import zlib
from collections import Counter, defaultdict

from claimbook.llm import queries
from claimbook.llm.sharding import assign_shards
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    corpus,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_multiset, make_dataframe, settings, collect_tuples


def sizes_frame(spark, rows):
    return make_dataframe(spark, "doc_id long, size long", list(rows))


def edges_frame(spark, rows):
    return make_dataframe(spark, "source long, target long", list(rows))


def validate_shards(rows, num_shards):
    """Assert that shard IDs are valid and slots are contiguous, then return the total size of each shard."""
    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in rows_by_shard
    )
    return [sum(row.size or 0 for row in shard) for shard in rows_by_shard]


def test_sample_shards_are_balanced_and_duplicate_texts_are_colocated(
    spark, sample_data, sample_texts
):
    rows = queries.balanced_shards(spark, sample_data).collect()
    shard_sizes = validate_shards(rows, 8)
    shards_by_text = defaultdict(set)
    assert max(shard_sizes) - min(shard_sizes) < 0.01 * max(shard_sizes)
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    for row in rows:
        text = (sample_texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text) + 1,
            zlib.crc32(text),
            "bytes",
            None,
        )
        shards_by_text[text].add(row.shard)
    assert max(map(len, shards_by_text.values())) == 1


def test_oversized_group_fills_one_shard_and_is_split(spark, tmp_path):
    texts = [*[prose(0)] * 300, *map(prose, range(1, 600)), *EDGE_CASE_TEXTS]
    corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    with settings(spark, NO_BROADCASTS):
        rows = queries.balanced_shards(spark, str(tmp_path)).collect()
    shard_sizes = validate_shards(rows, 8)
    assert len(rows) == len(texts) and max(shard_sizes) - min(shard_sizes) < 0.03 * max(
        shard_sizes
    )
    [(_, colocated_count)] = Counter(
        row.shard for row in rows if row.doc_id < 300
    ).most_common(1)
    assert colocated_count * len(prose(0).encode()) > 0.95 * min(shard_sizes)


def test_edge_cut_on_clustered_graph_is_far_below_random_baseline(spark):
    rng = random.Random(0)
    edges = [
        (node, node - node % 10 + rng.randrange(10))
        for node in range(300)
        for _ in range(4)
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(30)]
    documents_df = sizes_frame(
        spark, ((node, rng.randint(5, 15)) for node in range(400))
    )

    def count_cut_edges(max_passes):
        rows = assign_shards(
            documents_df, edges_frame(spark, edges), 4, max_passes=max_passes
        ).collect()
        shard_sizes = validate_shards(rows, 4)
        shard_by_doc = {row.doc_id: row.shard for row in rows}
        assert max(shard_sizes) - min(shard_sizes) <= 30
        return sum(
            shard_by_doc[source] != shard_by_doc[target] for source, target in edges
        )

    assert count_cut_edges(8) < 0.2 * count_cut_edges(0)


def test_handles_duplicates_nulls_self_loops_and_dangling_edges(spark):
    rows = [(1, 5), (1, 5), (2, 5), (3, None), (4, 0), *[(None, 5)] * 21]
    edges = [(1, 2), (2, 1), (1, 2), (3, 3), (3, None), (4, 99)]
    sharded_df = assign_shards(
        with_conflicting_columns(sizes_frame(spark, rows)), edges_frame(spark, edges), 3
    )
    assert collect_multiset(sharded_df.drop("shard", "slot")) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in rows
    )
    assert validate_shards(sharded_df.collect(), 3) == [40, 40, 40]
    assert sharded_df.where("doc_id IN (1, 2)").select("shard").distinct().count() == 1


def test_oversized_document_gets_dedicated_shard(spark):
    sharded_df = assign_shards(
        sizes_frame(spark, [(0, 1000), *((node, 10) for node in range(1, 61))]),
        edges_frame(spark, []),
        4,
    )
    assert sorted(validate_shards(sharded_df.collect(), 4)) == [200, 200, 200, 1000]


def test_empty_input(spark):
    assert (
        collect_tuples(assign_shards(sizes_frame(spark, []), edges_frame(spark, []), 8))
        == []
    )
