from collections import Counter
from contextlib import ExitStack
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from claimbook.operators.changes import KeyViolationError
from claimbook.plain_sql import plain_sql
from claimbook.session import SharedSettings, changed_settings
from claimbook.sources.extracts import read_extract
from claimbook.sources.inspection import describe_files, describe_history
from claimbook.sources.publishing import Publication
from claimbook.sources.queries import table_detail
from claimbook.sources.rosters import record_new_rosters
from claimbook.sources.schema import DraftSchema
from claimbook.sources.snapshots import SnapshotHistory
from claimbook.sources.tables import TableNotFoundError, Table, VersionNotFoundError
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    make_dataframe,
    run_duckdb_sql,
    measure_shuffle_bytes,
    collect_tuples,
)

FAILING_EXPR = "CAST(raise_error('disk full') AS STRING)"


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_dataframe(
        spark, "key int, value string", pairs
    ).coalesce(1)


@pytest.fixture
def keyed(schema, rows):
    table = schema.table("keyed")
    table.replace(rows((1, "a"), (2, None)), keys=["key"])
    return table


@pytest.fixture
def plain(schema, rows):
    table = schema.table("plain")
    table.replace(rows((1, "a"), (1, "a"), (2, None)))
    return table


def data_files(table):
    return {path: path.stat().st_size for path in Path(table.location).rglob("part-*")}


def test_reading_missing_table_or_version_raises(schema, keyed):
    with pytest.raises(TableNotFoundError):
        schema.read("absent")
    for version in (-1, 1):
        with pytest.raises(VersionNotFoundError):
            keyed.read(version)


def test_replace_supports_self_referencing_query(schema, plain):
    plain.replace(schema.sql("SELECT key, count(*) AS copies FROM plain GROUP BY key"))
    assert dict(collect_tuples(schema.read("plain"), "key", "copies")) == {1: 2, 2: 1}
    assert plain.read(0).count() == 3


def test_append_matches_columns_by_name_without_rewriting_files(spark, plain):
    original_files = data_files(plain)
    plain.append(make_dataframe(spark, "value string, key int", [("c", 3)]))
    plain.append(make_dataframe(spark, "key int", [(4,)]))
    assert collect_multiset(plain.read()) == Counter(
        [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, None)]
    )
    assert original_files.items() <= data_files(plain).items()
    assert plain.version(0).folders[0] in plain.version().folders


def test_append_rejects_unknown_columns_and_keyed_tables(plain, keyed, rows):
    with pytest.raises(ValueError, match="no columns extra"):
        plain.append(rows((3, "c")).withColumn("extra", F.lit(1)))
    with pytest.raises(ValueError, match="merge instead"):
        keyed.append(rows((1, "again")))


def test_merge_writes_only_changes_and_is_idempotent(keyed, rows):
    source = rows((1, "a"), (2, "b"), (3, "c"))
    assert dict(collect_tuples(keyed.merge(source))) == {2: "updated", 3: "inserted"}
    assert keyed.merge(source).isEmpty()
    assert collect_multiset(keyed.read()) == collect_multiset(source)
    assert collect_multiset(keyed.read(0)) == Counter([(1, "a"), (2, None)])


@pytest.mark.parametrize("source", [[(3, "c"), (3, "c")], [(None, "c")]])
def test_merge_rejects_duplicate_and_null_keys(keyed, rows, source):
    with pytest.raises(KeyViolationError):
        keyed.merge(rows(*source))
    assert keyed.version_count() == 1


def test_failed_write_leaves_table_unchanged(keyed, plain, rows):
    failing_df = rows((3, "c")).withColumn("value", F.expr(FAILING_EXPR))
    operations = [
        lambda: keyed.merge(failing_df),
        lambda: keyed.update(F.col("key") == 2, {"value": F.expr(FAILING_EXPR)}),
        lambda: plain.update(F.col("key") == 2, {"value": F.expr(FAILING_EXPR)}),
        lambda: plain.append(failing_df),
        lambda: plain.replace(failing_df),
    ]
    for operation in operations:
        with pytest.raises(Exception, match="disk full"):
            operation()
    assert collect_multiset(keyed.read()) == Counter([(1, "a"), (2, None)])
    assert collect_multiset(plain.read()) == Counter([(1, "a"), (1, "a"), (2, None)])


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_update_rewrites_only_affected_directories(schema, rows, partition_by):
    table = schema.table("batches")
    table.replace(rows((1, "a"), (2, "b")), partition_by=partition_by)
    table.append(rows((2, None), (2, None), (3, "c")))
    for value in ("filled", "filled again"):
        table.update(F.col("value").isNull(), {"value": F.lit(value)})
    assert collect_multiset(table.read()) == Counter(
        [(1, "a"), (2, "b"), (2, "filled"), (2, "filled"), (3, "c")]
    )
    assert table.version().folders[0] == table.version(0).folders[0]
    assert table.version(3).folders == table.version(2).folders


def test_keys_cannot_be_updated(keyed):
    with pytest.raises(ValueError, match="key columns"):
        keyed.update(F.lit(True), {"key": F.lit(1)})


def test_added_column_defaults_to_null_and_is_absent_from_earlier_versions(keyed):
    original_files = data_files(keyed)
    keyed.add_column("audit", IntegerType())
    assert data_files(keyed) == original_files
    assert collect_multiset(keyed.read()) == Counter([(1, "a", None), (2, None, None)])
    for audit_value in (7, 8):
        keyed.update(F.col("audit").isNull(), {"audit": F.lit(audit_value)})
    assert collect_multiset(keyed.read()) == Counter([(1, "a", 7), (2, None, 7)])
    assert keyed.read(0).columns == ["key", "value"]
    with pytest.raises(ValueError, match="already has"):
        keyed.add_column("AUDIT", IntegerType())


def test_describe_history_for_keyed_table(keyed, rows):
    keyed.update(F.lit(True), {"value": F.lit("a")})
    keyed.merge(rows((1, "a")))
    keyed.merge(rows((1, "z"), (3, "c")))
    keyed.restore(1)
    keyed.restore(3)
    keyed.compact()
    keyed.replace(rows((3, "c"), (4, "d")), keys=["key"])
    assert collect_tuples(describe_history(keyed)) == [
        (0, "write", 2, 2, 0, 0),
        (1, "update", 2, 0, 1, 0),
        (2, "merge", 2, 0, 0, 0),
        (3, "merge", 3, 1, 1, 0),
        (4, "restore", 2, 0, 1, 1),
        (5, "restore", 3, 1, 1, 0),
        (6, "compact", 3, 0, 0, 0),
        (7, "write", 2, 1, 0, 2),
    ]


def test_describe_history_for_table_without_keys(plain, rows):
    plain.append(rows((3, "c")))
    plain.add_column("audit", IntegerType())
    plain.update(F.col("key") == 1, {"audit": F.lit(7)})
    assert collect_tuples(describe_history(plain)) == [
        (0, "write", 3, 3, 0, 0),
        (1, "append", 4, 1, 0, 0),
        (2, "add_column", 4, 0, 0, 0),
        (3, "update", 4, 2, 0, 2),
    ]


def test_each_merge_creates_exactly_one_version(keyed, rows):
    for version in range(1, 21):
        keyed.merge(rows((2, str(version))), marks={"job": version})
    assert (keyed.version_count(), keyed.mark("job")) == (21, 20)
    for version in (1, 17, 18, 20):
        assert collect_multiset(keyed.read(version)) == Counter(
            [(1, "a"), (2, str(version))]
        )


def test_merge_rewrites_only_partitions_with_superseded_rows(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "env=test 1" / "table"))
    original_rows = [(1, "same"), (2, "50% a/b+c=d"), (3, "50% a/b+c=d"), (4, None)]
    table.replace(rows(*original_rows), keys=["key"], partition_by=["value"])
    table.merge(rows((1, "same"), (2, "same"), (4, "moved"), (5, None)))
    assert collect_multiset(table.read()) == Counter(
        [(1, "same"), (2, "same"), original_rows[2], (4, "moved"), (5, None)]
    )
    assert collect_multiset(table.read_unshared(0, 1)) == Counter(original_rows[1:])
    assert collect_multiset(table.read(0)) == Counter(original_rows)


def test_write_to_many_partitions_does_not_shuffle_when_gather_is_disabled(
    spark, schema, rows
):
    table = schema.table("spread")
    pairs = [(key, f"part {key % 70}" if key else None) for key in range(140)]
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: table.replace(rows(*pairs), partition_by=["value"], gather=False),
        )
        == 0
    )
    assert len(table.version().folders) == 71
    assert collect_multiset(table.read()) == Counter(pairs)


def test_partitions_use_zstd_unless_session_overrides_codec(spark, schema, rows):
    def get_codecs():
        return {
            pq.read_metadata(path).row_group(0).column(0).compression
            for path in data_files(table)
        }

    table = schema.table("packed")
    table.replace(rows((1, "a"), (2, None)), partition_by=["value"])
    assert get_codecs() == {"ZSTD"}
    with changed_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        table.append(rows((3, "a")))
    assert get_codecs() == {"ZSTD", "SNAPPY"}
    assert collect_multiset(table.read()) == Counter([(1, "a"), (2, None), (3, "a")])


def test_shared_setting_persists_until_last_overlapping_context_exits(spark):
    shared_settings = SharedSettings({"claimbook.test.shared": "on"})
    with ExitStack() as stack:
        with shared_settings.held(spark):
            stack.enter_context(shared_settings.held(spark))
        assert spark.conf.get("claimbook.test.shared", None) == "on"
    assert spark.conf.get("claimbook.test.shared", None) is None


def test_draft_is_isolated_until_published_and_fails_on_write_conflict(
    schema, plain, rows
):
    first_draft = DraftSchema(schema).table("plain")
    second_draft = DraftSchema(schema).table("plain")
    first_draft.append(rows((3, "c")))
    second_draft.replace(rows((9, "z")))
    assert (first_draft.read().count(), plain.read().count()) == (4, 3)
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert plain.read().count() == 4


def test_commits_are_counted_without_directory_listing(spark, tmp_path):
    writer = Publication(spark, str(tmp_path))
    for version in range(10):
        assert writer.count() == Publication(spark, str(tmp_path)).count() == version
        writer.add_receipt(version, {})
        writer.receipt(version // 2)


def test_file_counts_cover_only_current_version(plain, rows):
    original_files = data_files(plain)
    plain.replace(rows((5, "e"), (6, "f")).repartitionByRange(2, "key"))
    total_bytes = sum(
        size for path, size in data_files(plain).items() if path not in original_files
    )
    assert collect_tuples(describe_files(plain)) == [(2, 2, 2, total_bytes)]


def test_table_detail_describes_stored_files(spark, awkward_data, schema):
    details = collect_tuples(table_detail(spark, awkward_data, schema.location))
    assert len(details) == 3
    for name, *detail in details:
        extract = run_duckdb_sql(f"SELECT * FROM {name}", awkward_data)
        files = data_files(schema.table(name))
        assert detail == [
            extract.num_rows,
            extract.num_columns,
            len(files),
            sum(files.values()),
        ]


def test_snapshot_history_keeps_all_versions_readable_after_restore(schema, rows):
    snapshots = [[(1, "a"), (2, None)], [(1, "a"), (3, "c")], [(1, "b"), (2, None)]]
    history = SnapshotHistory(schema.table("history"), ["key"])
    history.start(rows(*snapshots[0]).withColumn("version", F.lit(0)), last_version=0)
    assert [history.record(rows(*snapshot)) for snapshot in snapshots[1:]] == [1, 2]
    assert history.restore(0) == 3
    for version, snapshot in enumerate([*snapshots, snapshots[0]]):
        assert collect_multiset(history.as_of(version)) == Counter(snapshot)
    assert collect_multiset(history.table.read().where("key = 2")) == Counter(
        [(2, None, 0, 1), (2, None, 2, None)]
    )
    with pytest.raises(VersionNotFoundError):
        history.as_of(4)


def test_incremental_roster_history_matches_full_build(spark, schema, awkward_data):
    rosters = read_extract(spark, awkward_data, "provider_rosters")
    for batch in (rosters.where("roster_date = '2023-03-02'"), rosters, rosters):
        history = record_new_rosters(schema, batch)
    assert_matches_sql(history.table.read(), plain_sql("record_version"), awkward_data)


def test_history_with_late_arriving_roster_matches_full_build(
    spark, schema, awkward_data
):
    rosters = read_extract(spark, awkward_data, "provider_rosters")
    is_late = (
        F.col("roster_date")
        == sorted(collect_tuples(rosters.select("roster_date").distinct()))[1][0]
    )
    for batch in (rosters.where(~is_late), rosters.where(is_late)):
        history = record_new_rosters(schema, batch)
    assert_matches_sql(history.table.read(), plain_sql("record_version"), awkward_data)
