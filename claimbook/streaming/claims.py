"""Streaming upserts of claim records into the silver claims table.

A correction may arrive years after the claim, so no watermark could safely expire state. The silver table
itself therefore serves as the state, and each micro-batch rewrites only the month partitions with corrected claims.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from claimbook.layers import refresh, silver
from claimbook.sources.extracts import SCHEMAS
from claimbook.sources.schema import Schema
from claimbook.streaming.runner import (
    MAX_BYTES_PER_BATCH,
    run_available_now,
    empty_batch,
    stream_parquet,
)


def stream_claims_to_silver(
    schema: Schema,
    inbox: str,
    providers: DataFrame,
    run_time: datetime,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> None:
    """Upsert new claim records from `inbox` into `silver_claims`. Records may arrive out of order."""
    records = stream_parquet(
        schema.spark, inbox, SCHEMAS["bronze_claims"], max_bytes_per_batch
    )
    run_available_now(
        records,
        schema,
        "claim_records",
        lambda batch_df, _: upsert_claims(schema, batch_df, providers, run_time),
    )
    if not schema.table("silver_claims").exists():
        upsert_claims(schema, empty_batch(records), providers, run_time)


def upsert_claims(
    schema: Schema, records: DataFrame, providers: DataFrame, run_time: datetime
) -> None:
    """Merge records into `silver_claims`. Only a newer record replaces a claim, so replays are idempotent."""
    incoming_claims = silver.silver_claims(records, providers, run_time)
    table = schema.table("silver_claims")
    if table.exists():
        table.merge(incoming_claims, sequence="record_seq")
    else:
        refresh.store(schema, "silver_claims", incoming_claims)


def stream_claims_via_bronze(
    schema: Schema,
    inbox: str,
    run_time: datetime,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> None:
    """Like `stream_claims_to_silver`, but append to bronze first so that rebuilding silver loses no records."""
    schema.require("bronze_claims", "bronze_providers")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        refresh.append_new_records(schema.table("bronze_claims"), batch_df)
        refresh.refresh_silver_claims(schema, run_time)

    records = stream_parquet(
        schema.spark, inbox, SCHEMAS["bronze_claims"], max_bytes_per_batch
    )
    run_available_now(records, schema, "bronze_records", process_batch)
