import hashlib

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from claimbook.llm import exact_dedup, queries
from claimbook.llm.exact_dedup import deduplicate_stream
from claimbook.sources.tables import Table
from tests.llm.support import corpus, prose, with_conflicting_columns
from tests.support import assert_matches_sql, collect_multiset, collect_tuples

GROUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def source(tmp_path):
    return str(tmp_path / "new documents, part 1")


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


def append_documents(spark, source, *rows):
    with_conflicting_columns(corpus(spark, rows)).coalesce(1).write.mode(
        "append"
    ).parquet(source)


def test_sample_documents_match_reference_sql(spark, sample_data):
    sql = f"WITH documents AS (FROM '{sample_data}/documents.parquet') {queries.EXACT_DUPLICATES_SQL}"
    assert_matches_sql(queries.exact_duplicates(spark, sample_data), sql, sample_data)


def test_handles_edge_case_texts_and_ids(spark, source):
    long_text = prose(1, 20_000)
    case_variants = [(1, "École Z"), (2, "ÉCOLE z"), (3, "école z"), (4, "École Z ")]
    id_edge_cases = [(7, "x"), (7, "x"), (None, "X"), (None, "y")]
    append_documents(
        spark,
        source,
        *case_variants,
        (5, None),
        (6, ""),
        *id_edge_cases,
        (8, long_text),
        (9, long_text),
    )
    groups_df = deduplicate_stream(spark, source)
    assert collect_multiset(groups_df, *GROUP_COLUMNS).keys() == {
        *[
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 1, True),
            (4, 4, 1, True),
            (5, 6, 2, False),
            (6, 6, 2, True),
        ],
        *[
            (7, 7, 3, True),
            (7, 7, 3, False),
            (None, 7, 3, False),
            (None, None, 1, True),
        ],
        *[(8, 9, 2, False), (9, 9, 2, True)],
    }
    assert groups_df.count() == 12
    assert (
        dict(collect_tuples(groups_df, "doc_id", "digest"))[2]
        == hashlib.sha256("École z".encode()).hexdigest()
    )


def test_state_persists_across_runs_without_storing_text(spark, source, state):
    append_documents(spark, source, (5, "a"), (6, "b"))
    assert deduplicate_stream(spark, source, state).count() == 2
    append_documents(spark, source, (9, "A"), (1, "B"), (2, "c"))
    expected = [
        (1, 6, 2, False),
        (2, 2, 1, True),
        (5, 9, 2, False),
        (6, 6, 2, True),
        (9, 9, 2, True),
    ]
    for _ in range(2):
        assert (
            sorted(
                collect_tuples(deduplicate_stream(spark, source, state), *GROUP_COLUMNS)
            )
            == expected
        )
    state_df = spark.read.format("statestore").load(f"{state}/streams/exact_dedup")
    assert state_df.count() == 3
    assert (
        "row_index" in state_df.schema.simpleString()
        and "text" not in state_df.schema.simpleString()
    )


def test_hash_collisions_are_resolved_by_byte_comparison(spark, source):
    append_documents(spark, source, (1, "cat"), (2, "dog"), (3, "bird"))
    append_documents(spark, source, (4, "DOG"), (5, "cow"), (0, "Cat"), (6, "Bird"))
    groups_df = deduplicate_stream(
        spark, source, max_bytes_per_batch=1, digest=F.length
    )
    keep_ids = {0: 1, 1: 1, 2: 4, 3: 6, 4: 4, 5: 5, 6: 6}
    expected = [
        (doc_id, keep_id, 2 - (doc_id == 5), doc_id == keep_id)
        for doc_id, keep_id in keep_ids.items()
    ]
    assert sorted(collect_tuples(groups_df, *GROUP_COLUMNS)) == expected


@pytest.mark.parametrize("is_recorded", [False, True])
def test_batch_replay_is_idempotent(spark, source, state, monkeypatch, is_recorded):
    original_append = Table.append

    def failing_append(*args):
        if is_recorded:
            original_append(*args)
        raise OSError("made-up crash")

    append_documents(spark, source, (1, "a"), (2, "a"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", failing_append)
        deduplicate_stream(spark, source, state)
    assert sorted(
        collect_tuples(deduplicate_stream(spark, source, state), *GROUP_COLUMNS)
    ) == [(1, 2, 2, False), (2, 2, 2, True)]


def test_empty_input_returns_no_rows_and_preserves_session_conf(
    spark, source, tmp_path
):
    original_conf = {
        name: spark.conf.get(name, None) for name in exact_dedup.STATE_STORE_CONF
    }
    (tmp_path / "no files").mkdir()
    append_documents(spark, source)
    assert (
        collect_tuples(deduplicate_stream(spark, source))
        == collect_tuples(deduplicate_stream(spark, f"{tmp_path}/no files"))
        == []
    )
    assert {name: spark.conf.get(name, None) for name in original_conf} == original_conf
