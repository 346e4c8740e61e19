"""Tests for the streaming jobs. All claims are synthetic, and the malformed lines are intentional."""

from collections import Counter
from contextlib import contextmanager
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from claimbook.layers import refresh
from claimbook.periods import RUN_TIME
from claimbook.sources.feeds import QUARANTINE_TABLE
from claimbook.sources.publishing import Publication
from claimbook.streaming import claims, kpis
from claimbook.streaming.ingest import load_new_claim_files
from tests.support import (
    collect_multiset,
    claim_line,
    write_landing_file,
    make_dataframe,
    record,
)


@contextmanager
def crash_after_publishing(table_name):
    """Inject and expect a stream failure after the table is published but before Spark commits the micro-batch."""
    original_add_receipt = Publication.add_receipt

    def publish_then_crash(publication, version, receipt):
        original_add_receipt(publication, version, receipt)
        if publication.location.endswith(table_name):
            raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Publication, "add_receipt", publish_then_crash)
        yield


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def send(spark, inbox):
    return (
        lambda *rows: make_dataframe(spark, "bronze_claims", rows)
        .coalesce(1)
        .write.mode("append")
        .parquet(inbox)
    )


def test_files_are_loaded_exactly_once_when_batch_is_replayed(schema, tmp_path):
    landing_dir = tmp_path / "landing"
    lines = ["header", claim_line("C1"), claim_line("C1"), "TRAILER,2"]
    write_landing_file(landing_dir, "claims", "first.csv", lines)
    with crash_after_publishing("bronze_claims"):
        load_new_claim_files(schema, str(landing_dir), load_run=1)
    write_landing_file(landing_dir, "claims", "resent.csv", lines)
    for load_run in (2, 3):
        load_new_claim_files(schema, str(landing_dir), load_run)

    assert collect_multiset(schema.read("bronze_claims"), "file_name", "load_run") == {
        ("first.csv", 1): 2,
        ("resent.csv", 2): 2,
    }
    assert collect_multiset(
        schema.read(QUARANTINE_TABLE), "file_name", "raw_text"
    ) == Counter([("first.csv", "TRAILER,2"), ("resent.csv", "TRAILER,2")])


def test_silver_keeps_latest_valid_record_despite_out_of_order_data_and_replays(
    spark, schema, inbox, send
):
    providers = make_dataframe(spark, "bronze_providers", [])
    send(record("A", record_seq=5), record("B", record_seq=2))
    with crash_after_publishing("silver_claims"):
        claims.stream_claims_to_silver(schema, inbox, providers, RUN_TIME)
    send(
        record("A", record_seq=1), record("B", record_seq=3, service_date="2001-01-01")
    )
    send(record("A", record_seq=9, billed_amount=None), record(None, record_seq=10))
    claims.stream_claims_to_silver(
        schema, inbox, providers, RUN_TIME, max_bytes_per_batch=1
    )

    assert schema.table("silver_claims").version_count() == 4
    assert collect_multiset(
        schema.read("silver_claims"), "claim_id", "record_seq"
    ) == Counter([("A", 5), ("B", 3)])


def test_records_streamed_via_bronze_survive_crash_and_full_refresh(
    spark, schema, inbox, send
):
    refresh.store(
        schema,
        "bronze_claims",
        make_dataframe(spark, "bronze_claims", [record("A", record_seq=1)]),
    )
    refresh.store(
        schema, "bronze_providers", make_dataframe(spark, "bronze_providers", [])
    )
    send(record("A", record_seq=2), record("B", record_seq=3))
    with crash_after_publishing("bronze_claims"):
        claims.stream_claims_via_bronze(schema, inbox, RUN_TIME)
    claims.stream_claims_via_bronze(schema, inbox, RUN_TIME)
    streamed_rows = collect_multiset(
        schema.read("silver_claims"), "claim_id", "record_seq"
    )

    refresh.refresh_silver_claims(schema, RUN_TIME, incremental=False)
    assert (
        streamed_rows
        == collect_multiset(schema.read("silver_claims"), "claim_id", "record_seq")
        == Counter([("A", 2), ("B", 3)])
    )
    assert schema.read("bronze_claims").count() == 3


def test_corrections_retract_previous_kpi_contribution_exactly_once(
    spark, schema, inbox, send
):
    existing_claims = [
        record("moves", record_seq=1, service_date="2023-03-01"),
        record("loses payment", record_seq=2, lob=None),
        record("stays", record_seq=3),
    ]
    run_kpi_stream = partial(
        kpis.follow_monthly_kpis,
        schema,
        inbox,
        make_dataframe(spark, "bronze_claims", existing_claims),
    )
    run_kpi_stream()
    assert kpis.read_running_kpis(schema).count() == 3

    send(record("moves", record_seq=4, claim_status="DENIED", paid_amount=0))
    for table_name in (kpis.CONTRIBUTIONS_TABLE, kpis.RUNNING_KPI_TABLE):
        with crash_after_publishing(table_name):
            run_kpi_stream()
    send(
        record("loses payment", record_seq=5, lob=None, paid_amount=None),
        record("number reused", record_seq=3),
    )
    run_kpi_stream()

    assert collect_multiset(kpis.read_running_kpis(schema)) == Counter(
        [
            (date(2024, 1, 1), "MA", 2, 1, 50.0, 40.0, True),
            (date(2024, 1, 1), None, 1, 0, 0.0, None, True),
        ]
    )
