import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from claimbook.llm import jaccard_join as join_module
from claimbook.llm import queries
from claimbook.llm.components import connected_components
from claimbook.llm.jaccard_join import Similarity, drop_near_duplicates, jaccard_join
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    corpus,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import collect_multiset, make_dataframe, settings, collect_tuples


def reference_connected_components(nodes, edges):
    root = {node: node for node in nodes}
    while unmerged_edges := [edge for edge in edges if root[edge[0]] != root[edge[1]]]:
        for src, dst in unmerged_edges:
            root[src] = root[dst] = min(root[src], root[dst])
    return root


def reference_jaccard_join(texts):
    """Cluster texts by computing the exact Jaccard similarity of every pair that shares an n-gram."""
    sizes, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        tokens = (text or "").lower().encode().split()
        ngrams = {
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        }
        sizes[doc_id] = len(ngrams)
        for ngram in ngrams:
            inverted_index[ngram].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        pair
        for pair, count in overlaps.items()
        if 5 * count >= 4 * (sizes[pair[0]] + sizes[pair[1]] - count)
    ]
    root = reference_connected_components(texts, edges)
    degree = Counter(doc_id for pair in edges for doc_id in pair)
    component_sizes = Counter(root.values())
    return sorted(
        (doc_id, root[doc_id], component_sizes[root[doc_id]], degree[doc_id])
        for doc_id in texts
    )


def make_edited_text(seed, n_words, n_edits, rng):
    tokens = words(seed, n_words)
    for position in rng.sample(range(n_words), n_edits):
        tokens[position] = f"edit{rng.random()}"
    return " ".join(tokens)


@pytest.mark.parametrize(
    "similarity",
    [Similarity(), Similarity(block_texts=7), Similarity(block_bytes=30_000)],
)
def test_matches_reference_regardless_of_block_size(spark, similarity):
    rng = random.Random(0)
    large_cluster = [
        make_edited_text("large", 200, rng.randint(0, 4), rng) for _ in range(70)
    ]
    small_clusters = [
        make_edited_text(seed % 15, 120, rng.randint(0, 3), rng) for seed in range(60)
    ]
    chain = [
        " ".join(words("chain", 400)[start : start + 104]) for start in range(0, 290, 8)
    ]
    texts = [
        *large_cluster,
        *small_clusters,
        *chain,
        *[chain[3]] * 90,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    with settings(spark, NO_BROADCASTS):
        result = sorted(collect_tuples(jaccard_join(corpus(spark, texts), similarity)))
    assert result == reference_jaccard_join(dict(enumerate(texts)))


@pytest.mark.parametrize("block_texts", [5, 40])
def test_matches_reference_for_varying_shared_passage_ratios(spark, block_texts):
    rng = random.Random(2)
    passage = " ".join(words("passage", 120))
    unrelated_texts = [" ".join(words(length, length // 3)) for length in range(200)]
    small_clusters = [
        make_edited_text(f"kin {seed % 12}", 20 + seed % 12 * 4, rng.randint(0, 3), rng)
        for seed in range(48)
    ]
    large_cluster = [
        make_edited_text("large kin", 50, rng.randint(1, 3), rng) for _ in range(90)
    ]
    texts = [
        f"{passage} {suffix}"
        for suffix in (*unrelated_texts, *small_clusters, *large_cluster)
    ]
    rng.shuffle(texts)
    result = sorted(
        collect_tuples(
            jaccard_join(corpus(spark, texts), Similarity(block_texts=block_texts))
        )
    )
    assert result == reference_jaccard_join(dict(enumerate(texts)))


@pytest.fixture
def tile_rows(monkeypatch):
    """Return a function that counts the rows assigned to tiles by the most recent join."""
    original_visits, results = join_module._visits, []

    def record_visits(*args):
        results.append(original_visits(*args))
        return results[-1]

    monkeypatch.setattr(join_module, "_visits", record_visits)
    return lambda: results[-1].count()


def test_large_near_duplicate_cluster_is_linked_without_tiling(spark, tile_rows):
    template = " ".join(words("flood", 80))
    df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit(f"{template} "), "id").alias("text")
    )
    assert collect_multiset(jaccard_join(df), "class_id", "n_links") == {
        (0, 29_999): 30_000
    }
    assert tile_rows() == 0


def test_tile_replication_stays_low_with_shared_passage(spark, tile_rows):
    passage = words("passage", 120)
    texts = [
        " ".join([*passage, *words(doc_id // 4, 22), str(doc_id)])
        for doc_id in range(6_000)
    ]
    result_df = jaccard_join(corpus(spark, texts), Similarity(block_texts=100))
    assert sorted(collect_tuples(result_df)) == [
        (doc_id, doc_id - doc_id % 4, 4, 3) for doc_id in range(6_000)
    ]
    # Comparing against every block that shares an LSH band would replicate each text to 60 tiles.
    assert tile_rows() < 2 * len(texts)


def test_sample_documents_match_reference(spark, sample_data, sample_texts):
    assert sorted(
        collect_tuples(queries.similar_documents(spark, sample_data))
    ) == reference_jaccard_join(sample_texts)


def test_similarity_threshold_is_inclusive(spark):
    # 104 words yield 100 5-grams, 80 of which fall within the first 84 words.
    texts = [
        " ".join(words(seed, 104)[:length])
        for seed in range(200)
        for length in (104, 84 - seed % 2)
    ]
    link_counts = dict(
        collect_tuples(jaccard_join(corpus(spark, texts)), "doc_id", "n_links")
    )
    assert link_counts == {doc_id: 1 - doc_id // 2 % 2 for doc_id in range(400)}


def test_handles_duplicate_rows_null_ids_long_texts_and_extra_columns(spark):
    text_a = prose(1)
    text_b = prose(2)
    long_text = prose(3, 30_000)
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, text_a.upper()),
        (5, text_b),
        (None, prose(4)),
    ]
    df = with_conflicting_columns(
        corpus(
            spark, [*rows, (7, long_text), (6, long_text + " x"), (11, None), (10, " ")]
        )
    )
    assert collect_multiset(jaccard_join(df)) == {
        (5, 5, 4, 3): 2,
        (None, 5, 4, 3): 1,
        (9, 5, 4, 3): 1,
        (5, 5, 1, 0): 1,
        (None, None, 1, 0): 1,
        (7, 6, 2, 1): 1,
        (6, 6, 2, 1): 1,
        (11, 10, 2, 1): 1,
        (10, 10, 2, 1): 1,
    }
    expected = [
        (5, text_a),
        (5, text_b),
        (None, prose(4)),
        (6, long_text + " x"),
        (10, " "),
    ]
    assert collect_multiset(drop_near_duplicates(df)) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(jaccard_join(corpus(spark, []))) == []


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert Similarity().banding() == (40, 7)
    assert Similarity(threshold=0.5, recall=0.9, max_hashes=64).banding() == (18, 3)
    with pytest.raises(ValueError):
        Similarity(max_hashes=3).banding()


def test_connected_components_on_long_chain_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(1000), 300)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], leaf) for leaf in nodes[200:]),
    ]
    expected = {
        node: root
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    }
    assert sorted(
        collect_tuples(
            connected_components(make_dataframe(spark, "a long, b long", edges))
        )
    ) == sorted(expected.items())
