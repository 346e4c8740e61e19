"""Entry points that replay the raw extracts at `location` through the streaming jobs.

Each splits its input into deliveries and stops the job after every one, so that the next run has to resume
from the checkpoint. They run in a temporary schema and return the final result.
"""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.functions.dates import timestamp_ntz_lit
from claimbook.layers.access import Layers
from claimbook.layers.silver import PROVIDER_COLUMNS
from claimbook.operators.joins import lookup_join
from claimbook.periods import RUN_TIME
from claimbook.scratch import create_scratch_dir
from claimbook.sources.extracts import MONEY
from claimbook.sources.landing import land_files
from claimbook.sources.schema import open_schema
from claimbook.streaming import claims, ingest, kpis

NUM_DELIVERIES = 3
FIRST_RUN_AT = datetime(2025, 7, 16)


def ingest_incremental(
    spark: SparkSession, location: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Stream claim files into bronze in three runs: at `first_run_at`, after the rest land, and with no new files.

    Returns the run that loaded each file, with the file's row count and total billed amount.
    """
    lines = (
        Layers(spark, location).raw("landing_lines").where(F.col("feed") == "claims")
    )
    file_arrivals = lines.groupBy("file_name").agg(
        (F.min("landed_at") < timestamp_ntz_lit(first_run_at)).alias("is_early")
    )
    lines = lookup_join(lines, file_arrivals, ["file_name"])
    schema = open_schema(spark, None)
    landing_dir = create_scratch_dir(spark, "landing")

    land_files(lines.where("is_early"), landing_dir)
    ingest.load_new_claim_files(schema, landing_dir, load_run=1)
    land_files(lines.where("NOT is_early"), landing_dir)
    ingest.load_new_claim_files(schema, landing_dir, load_run=2)
    ingest.load_new_claim_files(schema, landing_dir, load_run=3)
    return (
        schema.read("bronze_claims")
        .groupBy("file_name", "load_run")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("billed_amount").cast(MONEY).alias("total_billed"),
        )
    )


def stream_silver_claims(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stream all raw claim records, out of order, into an empty silver table and return the resulting claims."""
    layers = Layers(spark, location)
    schema = open_schema(spark, None)
    inbox = create_scratch_dir(spark, "inbox")
    for delivery_df in _split_into_deliveries(layers.records):
        delivery_df.write.mode("append").parquet(inbox)
        claims.stream_claims_to_silver(schema, inbox, layers.providers, run_time)
    return schema.read("silver_claims").select(
        "claim_id",
        "record_seq",
        "provider_id",
        "claim_status",
        "billed_amount",
        "paid_amount",
        *PROVIDER_COLUMNS,
        "service_month",
        "days_to_submit",
    )


def stream_monthly_kpi(spark: SparkSession, location: str) -> DataFrame:
    """Stream the pending batch on top of the existing claims and return the KPIs per month and line of business."""
    layers = Layers(spark, location)
    schema = open_schema(spark, None)
    inbox = create_scratch_dir(spark, "inbox")
    for delivery_df in _split_into_deliveries(layers.raw("claim_batch")):
        delivery_df.write.mode("append").parquet(inbox)
        kpis.follow_monthly_kpis(schema, inbox, layers.records)
    return kpis.read_running_kpis(schema)


def _split_into_deliveries(records: DataFrame) -> Iterator[DataFrame]:
    """Split records into hash buckets by `record_seq`, so that a claim's records may arrive out of order."""
    bucket = F.pmod(F.xxhash64("record_seq"), F.lit(NUM_DELIVERIES))
    return (records.where(bucket == bucket_id) for bucket_id in range(NUM_DELIVERIES))
