import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimbook.operators.chains import resolve_chains
from claimbook.operators.changes import diff_snapshots, merge_changes, update_where
from claimbook.operators.history import build_history, snapshot_at
from claimbook.operators.joins import lookup_join, filter_new_rows
from claimbook.operators.masking import masked
from claimbook.operators.ranking import with_ranks, with_running_totals
from tests.support import collect_multiset, make_dataframe, settings, collect_tuples

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    facts_df = make_dataframe(
        spark,
        "key long, fact string",
        [(1, "known"), (2, "unknown"), (None, "keyless")],
    )
    lookup_df = make_dataframe(
        spark, "key int, name string", [(1, "one"), (None, "none")]
    )
    assert collect_multiset(
        lookup_join(facts_df, lookup_df, ["key"]), "fact", "name"
    ) == Counter([("known", "one"), ("unknown", None), ("keyless", None)])
    assert collect_multiset(
        lookup_join(facts_df, lookup_df, ["key"], "inner", match_nulls=True), "name"
    ) == Counter([("one",), ("none",)])


def test_filter_new_rows_deduplicates_and_excludes_existing_keys(spark):
    batch_df = make_dataframe(
        spark, "value string, key int", [("old", 1), ("new", 2), ("new", 2)]
    )
    assert collect_tuples(
        filter_new_rows(
            batch_df, make_dataframe(spark, "key int", [(1,), (1,), (3,)]), "key"
        )
    ) == [("new", 2)]


def test_with_ranks_matches_reference_implementation(spark):
    rng = random.Random(2)
    rows = [
        (row_id, rng.choice(["a", "a", "b", None]), rng.choice([1, 2, 2, 5, None]))
        for row_id in range(120)
    ]

    def compute_rank(group, value, sign):
        peer_values = [
            other
            for _, peer_group, other in rows
            if peer_group == group and other is not None
        ]
        return 1 + sum(
            value is None or sign * other < sign * value for other in peer_values
        )

    orderings = {"up": F.col("value"), "down": -F.col("value")}
    ranked_df = with_ranks(
        make_dataframe(spark, "id int, team string, value int", rows),
        ["team"],
        orderings,
    )
    assert collect_multiset(ranked_df) == Counter(
        (*row, compute_rank(*row[1:], 1), compute_rank(*row[1:], -1)) for row in rows
    )


def test_running_totals_accumulate_across_partitions_of_large_group(spark):
    rng = random.Random(3)
    rows = [
        (row_id, rng.choice(["a"] * 8 + ["b", None]), rng.choice([7, 7, 7, 1, -3]))
        for row_id in range(600)
    ]
    expected = Counter()
    running_counts = Counter()
    running_totals = Counter()
    for row_id, team, value in sorted(rows, key=lambda row: (-row[2], row[0])):
        running_counts[team] += 1
        running_totals[team] += value
        expected[row_id, team, value, running_counts[team], running_totals[team]] += 1
    with settings(spark, NO_PARTITION_COALESCING):
        result_df = with_running_totals(
            make_dataframe(spark, "id int, team string, value int", rows),
            ["team"],
            [F.desc("value"), F.asc("id")],
            {"place": F.lit(1), "so_far": F.col("value")},
        )
        assert collect_multiset(result_df) == expected


def reference_follow_links(links, node):
    visited = []
    while links.get(node) is not None:
        if node in visited:
            return None, None
        visited.append(node)
        node = links[node]
    return node, len(visited)


def assert_links_are_followed(spark, links):
    chains_df = resolve_chains(
        make_dataframe(spark, "node int, next int", list(links.items())), "node", "next"
    )
    assert collect_multiset(chains_df) == Counter(
        (node, *reference_follow_links(links, node)) for node in links
    )


@examples(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(0, 14), st.none() | st.integers(0, 16), min_size=8))
def test_resolve_chains_matches_reference_implementation(spark, links):
    assert_links_are_followed(spark, links)


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    chain = {node: node + 1 for node in range(300)}
    cycle = {1_000 + node: 1_000 + (node + 1) % 64 for node in range(64)}
    assert_links_are_followed(
        spark, chain | cycle | {2_000: 1_005, 2_001: 150, 2_002: 2_002}
    )


def test_snapshot_at_reconstructs_every_version_from_history(spark):
    rng = random.Random(4)
    rows = [
        (key, rng.choice(["x", "x", None]), version)
        for key in range(25)
        for version in range(4)
    ]
    rows = [row for row in rows if rng.random() < 0.8]
    history_df = build_history(
        make_dataframe(spark, "key int, value string, version int", rows),
        ["key"],
        last_version=3,
    )
    assert history_df.count() < len(rows)
    for version in range(4):
        assert collect_multiset(snapshot_at(history_df, version)) == Counter(
            row[:2] for row in rows if row[2] == version
        )


def test_update_where_evaluates_assignments_against_original_values(spark):
    df = make_dataframe(spark, "a int, b int", [(1, 2), (4, 3), (None, 5)])
    swapped_df = update_where(
        df, F.col("a") < F.col("b"), {"a": F.col("b"), "b": F.col("a")}
    )
    assert collect_tuples(swapped_df) == [(2, 1), (4, 3), (None, 5)]
    with pytest.raises(ValueError, match="unknown columns: c"):
        update_where(df, F.lit(True), {"c": F.lit(0)})


def test_merge_changes_upserts_only_new_keys_and_changed_or_newer_rows(spark):
    schema_ddl = "key int, value string, seq int"
    target_df = make_dataframe(
        spark, schema_ddl, [(1, None, 5), (2, "b", 5), (3, "c", 5)]
    )
    source_df = make_dataframe(
        spark, schema_ddl, [(1, None, 5), (2, None, 6), (3, "stale", 4), (4, "d", 1)]
    )
    changes_with_seq = dict(
        collect_tuples(
            merge_changes(target_df, source_df, ["key"], "seq"), "key", "row_change"
        )
    )
    changes_without_seq = dict(
        collect_tuples(
            merge_changes(target_df, source_df, ["key"]), "key", "row_change"
        )
    )
    assert changes_with_seq == {2: "updated", 4: "inserted"}
    assert changes_without_seq == {2: "updated", 3: "updated", 4: "inserted"}


def test_diff_snapshots_treats_missing_column_as_null(spark):
    before_df = make_dataframe(
        spark, "key int, value string", [(1, None), (2, "b"), (3, "c")]
    )
    after_df = make_dataframe(
        spark,
        "extra int, key int, value string",
        [(None, 1, None), (0, 2, "b"), (None, 4, None)],
    )
    assert dict(collect_tuples(diff_snapshots(before_df, after_df, ["key"]))) == {
        2: "updated",
        3: "deleted",
        4: "inserted",
    }


def test_masking_applies_to_nulls_and_rejects_unknown_columns(spark):
    # The birth date is synthetic.
    members_df = make_dataframe(
        spark, "id int, born string", [(1, "1990-01-01"), (2, None)]
    )
    assert collect_tuples(
        masked(members_df, {"born": "PHI"}, ["phi", "PHI_ACCESS"])
    ) == [(1, "****"), (2, "****")]
    assert collect_tuples(
        masked(members_df, {"born": "PHI"}, ["PHI"])
    ) == collect_tuples(members_df)
    with pytest.raises(ValueError, match="birth_date"):
        masked(members_df, {"birth_date": "PHI"}, [])
