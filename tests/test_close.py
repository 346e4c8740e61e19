import logging
import gzip
import os
import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from claimbook.layers import refresh
from claimbook.operators.changes import diff_snapshots
from claimbook.periods import NEXT_RUN_TIME, RUN_TIME
from claimbook.plans.close import FULL, INCREMENTAL, close_from_landing, close_month
from claimbook.quality.checks import QualityGateError
from claimbook.sources.feeds import QUARANTINE_TABLE
from claimbook.sources.schema import Schema
from claimbook.sources.tables import TableNotFoundError
from tests.support import (
    collect_multiset,
    claim_line,
    write_landing_file,
    make_dataframe,
    record,
    settings,
    collect_tuples,
)

CLOSED_TABLES = ("bronze_claims", "silver_claims", refresh.MONTHLY_KPI)

BRONZE = [
    record("kept", record_seq=1),
    record("moved", record_seq=2, service_date="2025-05-20"),
    record("not displaced", record_seq=3),
    record("already newer", record_seq=50),
]
BATCH = [
    record("kept", record_seq=1, billed_amount=999),
    record(
        "moved",
        record_seq=10,
        service_date="2025-06-02",
        claim_status="DENIED",
        paid_amount=None,
    ),
    record("not displaced", record_seq=11, billed_amount=0),
    record("already newer", record_seq=12, service_date="2025-06-03"),
    record("new", record_seq=13, service_date="2025-06-30"),
    record("new", record_seq=13, service_date="2025-06-30"),
    record(None, record_seq=14, service_date="2025-06-30"),
]
EXPECTED_JUNE_SUMMARY = [(date(2025, 6, 1), "MA", 2, 1, 1, 200.0, 80.0, 50.0)]


class SimulatedCrash(Exception):
    pass


@pytest.fixture(scope="module")
def batch(spark):
    return make_dataframe(spark, "claim_batch", BATCH)


@pytest.fixture(scope="module")
def new_loaded_schema(spark, tmp_path_factory):
    template_schema = Schema(spark, str(tmp_path_factory.mktemp("loaded")))
    refresh.store(
        template_schema, "bronze_claims", make_dataframe(spark, "bronze_claims", BRONZE)
    )
    refresh.store(
        template_schema, "bronze_members", make_dataframe(spark, "bronze_members", [])
    )
    providers_df = make_dataframe(
        spark, "bronze_providers", [{"provider_id": "P1", "specialty": "Imaging"}]
    )
    refresh.store(template_schema, "bronze_providers", providers_df)
    refresh.refresh_silver_claims(template_schema, datetime(2025, 6, 1, 6))
    return lambda: Schema(
        spark,
        shutil.copytree(
            template_schema.location, tmp_path_factory.mktemp("copy") / "schema"
        ),
    )


@pytest.fixture
def loaded(new_loaded_schema):
    return new_loaded_schema()


@pytest.fixture(scope="module")
def cleanly_closed(new_loaded_schema, batch):
    """Return the baseline table contents after an uninterrupted close with a full refresh of silver."""
    schema = new_loaded_schema()
    assert (
        collect_tuples(close_month(schema, batch, RUN_TIME, FULL))
        == EXPECTED_JUNE_SUMMARY
    )
    return read_table_contents(schema)


def read_table_contents(schema):
    return {
        name: collect_multiset(schema.read(name).drop("silver_load_ts"))
        for name in CLOSED_TABLES
    }


def changed_claims(silver):
    return dict(
        collect_tuples(diff_snapshots(silver.read(0), silver.read(), ["claim_id"]))
    )


def version_counts(schema):
    return [schema.table(name).version_count() for name in CLOSED_TABLES]


def test_incremental_close_matches_full_refresh_and_is_idempotent(
    loaded, batch, cleanly_closed, caplog
):
    with caplog.at_level(logging.WARNING):
        assert (
            collect_tuples(close_month(loaded, batch, RUN_TIME))
            == EXPECTED_JUNE_SUMMARY
        )
    assert "denial_rate_range" in caplog.text
    assert read_table_contents(loaded) == cleanly_closed
    silver = loaded.table("silver_claims")
    assert changed_claims(silver) == {"moved": "updated", "new": "inserted"}

    assert (
        collect_tuples(
            close_month(loaded, batch, datetime(2025, 9, 9), month=date(2025, 6, 15))
        )
        == EXPECTED_JUNE_SUMMARY
    )
    assert read_table_contents(loaded) == cleanly_closed
    assert version_counts(loaded)[:2] == [2, 2]


@pytest.mark.parametrize(
    "last_published, versions",
    [("bronze_claims", [2, 1, 0]), ("silver_claims", [2, 2, 0])],
)
def test_rerun_recovers_from_crash_between_writes(
    spark, loaded, batch, cleanly_closed, last_published, versions
):
    def crash_after_publish(table_name):
        if table_name == last_published:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        close_month(loaded, batch, RUN_TIME, on_published=crash_after_publish)
    assert version_counts(loaded) == versions
    close_month(Schema(spark, loaded.location), batch, RUN_TIME)
    assert read_table_contents(loaded) == cleanly_closed


def test_failed_quality_check_publishes_nothing(loaded, batch):
    loaded.table("silver_claims").update(
        F.col("claim_id") == "kept", {"billed_amount": F.lit(-1)}
    )
    versions_before = version_counts(loaded)
    with pytest.raises(QualityGateError, match="invalid_amounts"):
        close_month(loaded, batch, RUN_TIME)
    assert version_counts(loaded) == versions_before


def test_close_requires_all_bronze_tables_and_valid_mode(schema, batch):
    with pytest.raises(
        TableNotFoundError, match="bronze_claims, bronze_members, bronze_providers"
    ):
        close_month(schema, batch, RUN_TIME)
    with pytest.raises(ValueError, match="run mode"):
        close_month(schema, batch, RUN_TIME, mode="quick")


@pytest.mark.parametrize(
    "provider, specialty, claims_rewritten",
    [
        ({"provider_id": "P1", "specialty": "Hospice"}, "Hospice", 4),
        (
            {"provider_id": "P1", "specialty": "Imaging", "provider_name": "Renamed"},
            "Imaging",
            0,
        ),
        ({"provider_id": "P2", "specialty": "Hospice"}, None, 4),
    ],
)
def test_provider_change_rewrites_only_affected_claims(
    spark, loaded, provider, specialty, claims_rewritten
):
    refresh.store(
        loaded,
        "bronze_providers",
        make_dataframe(spark, "bronze_providers", [provider]),
    )
    for _ in range(2):
        refresh.refresh_silver_claims(loaded, RUN_TIME)
    silver = loaded.table("silver_claims")
    assert collect_tuples(silver.read(), "specialty") == [(specialty,)] * 4
    assert (silver.version_count(), len(changed_claims(silver))) == (
        2,
        claims_rewritten,
    )


def test_new_bronze_column_propagates_to_silver(loaded):
    loaded.table("bronze_claims").add_column("payer", StringType())
    refresh.refresh_silver_claims(loaded, RUN_TIME)
    assert "payer" in loaded.read("silver_claims").columns


@pytest.mark.parametrize("mode", [INCREMENTAL, FULL])
def test_landed_records_are_sequenced_by_mtime_file_and_line_and_ingested_once(
    loaded, tmp_path, mode
):
    landing_dir = tmp_path / "landing"

    def write_claims_file(file_name, landed_at, *lines):
        write_landing_file(landing_dir, "claims", file_name, ["header", *lines])
        os.utime(landing_dir / "feed=claims" / file_name, (landed_at, landed_at))

    def run_close():
        with settings(loaded.spark, {"spark.sql.files.maxPartitionBytes": "700"}):
            summary_df = close_from_landing(
                loaded, str(landing_dir), NEXT_RUN_TIME, mode
            )
        return collect_tuples(summary_df, "total_billed", "landed_claims")

    write_claims_file(
        "z.csv", 1_000, *(claim_line("L", billed) for billed in range(1, 41))
    )
    # The last line is intentionally malformed.
    write_claims_file(
        "b.csv",
        2_000,
        claim_line("kept", 200),
        "",
        claim_line("M", 300),
        claim_line("N", "$4"),
    )
    write_claims_file("a.csv", 2_000, claim_line("M", 1))
    assert run_close() == [(540, 3)]
    write_claims_file("late.csv", 500, claim_line("L", 50))
    assert run_close() == run_close() == [(550, 3)]

    lineage = collect_tuples(
        loaded.read("bronze_claims").orderBy("record_seq"), "file_name", "line_no"
    )
    expected_lineage = [
        *(("z.csv", line) for line in range(2, 42)),
        ("a.csv", 2),
        ("b.csv", 2),
        ("b.csv", 4),
        ("late.csv", 2),
    ]
    assert lineage == [(None, None)] * len(BRONZE) + expected_lineage
    assert collect_tuples(loaded.read(QUARANTINE_TABLE), "file_name", "raw_text") == [
        ("b.csv", claim_line("N", "$4"))
    ]
    assert collect_tuples(
        loaded.read(refresh.MONTHLY_KPI), "kpi_date", "claims_received"
    ) == [(date(2025, 7, 1), 3)]


def test_first_close_from_landing_does_not_rewrite_unaffected_partitions(
    new_loaded_schema, tmp_path
):
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir, "claims", "a.csv", ["header", claim_line("moved"), claim_line("L")]
    )
    incremental_schema = new_loaded_schema()
    full_refresh_schema = new_loaded_schema()
    for schema, mode in (
        (incremental_schema, INCREMENTAL),
        (full_refresh_schema, FULL),
    ):
        close_from_landing(schema, str(landing_dir), NEXT_RUN_TIME, mode)
    silver = incremental_schema.table("silver_claims")
    assert collect_tuples(
        silver.read_unshared(0, silver.version().number), "claim_id"
    ) == [("moved",)]
    assert silver.read().schema == full_refresh_schema.read("silver_claims").schema
    assert read_table_contents(incremental_schema) == read_table_contents(
        full_refresh_schema
    )


def test_ingested_file_is_not_read_again(loaded, tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, "claims", "a.csv", ["header"])
    gzip_path = landing_dir / "feed=claims" / "b 1%.csv.gz"
    gzip_path.write_bytes(gzip.compress(f"header\n{claim_line('L')}\n".encode()))
    assert collect_tuples(
        close_from_landing(loaded, str(landing_dir), NEXT_RUN_TIME), "landed_claims"
    ) == [(1,)]
    # Corrupt the file so that reading it again would fail the close.
    gzip_path.write_bytes(b"no longer gzip")
    write_landing_file(landing_dir, "claims", "c.csv", ["header", claim_line("M")])
    assert collect_tuples(
        close_from_landing(loaded, str(landing_dir), NEXT_RUN_TIME), "landed_claims"
    ) == [(2,)]


@pytest.mark.parametrize("last_published", [QUARANTINE_TABLE, "bronze_claims"])
def test_interrupted_close_from_landing_ingests_records_exactly_once(
    loaded, tmp_path, last_published
):
    def interrupt_after_publish(table_name):
        if table_name == last_published:
            raise InterruptedError(table_name)

    landing_dir = tmp_path / "landing"
    # The last line is intentionally malformed.
    write_landing_file(
        landing_dir,
        "claims",
        "a.csv",
        ["header", claim_line("L"), claim_line("N", "$4")],
    )
    with pytest.raises(InterruptedError):
        close_from_landing(
            loaded,
            str(landing_dir),
            NEXT_RUN_TIME,
            on_published=interrupt_after_publish,
        )
    assert collect_tuples(
        close_from_landing(loaded, str(landing_dir), NEXT_RUN_TIME), "landed_claims"
    ) == [(1,)]
    assert (
        loaded.read("bronze_claims").count(),
        loaded.read(QUARANTINE_TABLE).count(),
    ) == (len(BRONZE) + 1, 1)


def test_landed_files_are_reprocessed_after_failed_quality_check(loaded, tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, "claims", "a.csv", ["header"])
    close_from_landing(loaded, str(landing_dir), NEXT_RUN_TIME)
    loaded.table("silver_claims").update(
        F.col("claim_id") == "kept", {"billed_amount": F.lit(-1)}
    )
    write_landing_file(landing_dir, "claims", "b.csv", ["header", claim_line("L")])
    versions_before = version_counts(loaded)
    with pytest.raises(QualityGateError):
        close_from_landing(loaded, str(landing_dir), NEXT_RUN_TIME)
    assert version_counts(loaded) == versions_before
    assert collect_tuples(
        close_from_landing(loaded, str(landing_dir), NEXT_RUN_TIME, FULL),
        "landed_claims",
    ) == [(1,)]
