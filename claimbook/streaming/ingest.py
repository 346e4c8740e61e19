"""Exactly-once ingestion of claim files from the landing zone into bronze."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.sources import feeds
from claimbook.sources.landing import feed_folder, stream_lines
from claimbook.sources.schema import Schema
from claimbook.streaming.runner import (
    MAX_BYTES_PER_BATCH,
    run_available_now,
    is_batch_applied,
    empty_batch,
)

STREAM_NAME = "claim_files"


def load_new_claim_files(
    schema: Schema,
    landing_dir: str,
    load_run: int,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> None:
    """Append new claim files to `bronze_claims`, tagged with `load_run`, and quarantine invalid records."""
    feeds.require_feed_schema(schema)
    lines = stream_lines(
        schema.spark, feed_folder(landing_dir, "claims"), max_bytes_per_batch
    )
    run_available_now(
        lines, schema, STREAM_NAME, partial(load_claim_lines, schema, load_run)
    )
    if not schema.table("bronze_claims").exists():
        load_claim_lines(schema, load_run, empty_batch(lines), batch_id=-1)


def load_claim_lines(
    schema: Schema, load_run: int, lines: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch to the bronze and quarantine tables, skipping any table that has already committed it."""
    with feeds.checked(lines) as parsed_df:
        outputs = {
            "bronze_claims": feeds.get_valid_records(parsed_df, "claims"),
            feeds.QUARANTINE_TABLE: feeds.get_rejected_records(parsed_df),
        }
        for table_name, df in outputs.items():
            if not is_batch_applied(schema, table_name, STREAM_NAME, batch_id):
                schema.table(table_name).append(
                    df.withColumn("load_run", F.lit(load_run)),
                    marks={STREAM_NAME: batch_id},
                )
