"""Entry points for ingestion, export and table updates, using the raw extracts at `location`.

Each writes to the schema at `target`, or to a temporary schema, and returns the result read back from it.
"""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from claimbook.layers import refresh
from claimbook.layers.access import Layers
from claimbook.layers.silver import current_claims
from claimbook.operators.masking import PROTECTED_COLUMNS, masked
from claimbook.operators.stacking import union_with_label
from claimbook.periods import RUN_TIME, month_start
from claimbook.scratch import create_scratch_dir, stage_as_parquet
from claimbook.serving import Caller
from claimbook.sources import feeds, remittance
from claimbook.sources.export import read_export, write_export
from claimbook.sources.files import Folder
from claimbook.sources.inspection import describe_files, describe_history
from claimbook.sources.landing import feed_folder, land_files
from claimbook.sources.rosters import record_new_rosters
from claimbook.sources.schema import Schema, open_schema
from claimbook.sources.tables import Table

# Access groups for each role that can query member data.
ROLES = {"analyst": ["FINANCE"], "auditor": ["FINANCE", "PHI_ACCESS"]}

CLAIMS_BY_BIRTH_YEAR = """
SELECT nullif(left(date_of_birth, 4), '') AS birth_year, count(*) AS member_count,
       sum(claim_count) AS claim_count, CAST(sum(paid_amount) AS DECIMAL(18, 2)) AS total_paid
FROM (SELECT member_id, count(*) AS claim_count, sum(paid_amount) AS paid_amount FROM current_claims GROUP BY 1)
JOIN bronze_members USING (member_id)
GROUP BY 1
"""


def ingest_claims_csv(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Load the landed claim files into bronze, quarantining malformed records; return the loaded records."""
    return _ingest(spark, location, target, only_feed="claims").read("bronze_claims")


def ingest_bronze_feeds(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Load the member, provider and claim feeds into their bronze tables; return per-file audit counts."""
    return _ingest(spark, location, target).read(feeds.AUDIT)


def ingest_remittance_files(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Load the payers' 835 files into bronze deposits, payments and adjustments; return the claim payments."""
    layers = Layers(spark, location)
    schema = open_schema(spark, target)
    remittance.load_remittances(schema, layers.raw("remittance_files"))
    return remittance.with_denial_category(
        schema.read(remittance.PAYMENTS_TABLE), layers.raw("denial_codes")
    )


def remittance_deposits(spark: SparkSession, location: str) -> DataFrame:
    """Return each 835 deposit, reconciled against its claims and provider adjustments, with an `is_resent` flag."""
    segments = remittance.read_segments(Layers(spark, location).raw("remittance_files"))
    return remittance.with_resent_flag(
        stage_as_parquet(remittance.parse_deposits(segments))
    ).drop("landed_at", "payer_name")


def remittance_adjustments(spark: SparkSession, location: str) -> DataFrame:
    """Return the claim adjustments in the 835 files with their reason codes and denial categories."""
    layers = Layers(spark, location)
    adjustments = remittance.parse_adjustments(
        remittance.read_segments(layers.raw("remittance_files"))
    )
    categorized_df = remittance.with_denial_category(
        adjustments, layers.raw("denial_codes"), "carc_code"
    )
    return categorized_df.select(
        *adjustments.columns[:-1], "denial_category", "adjustment_amount"
    )


def export_csv(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Export deduplicated denial notices as CSV, including payer notes; return the rows read back from the files."""
    notices = Layers(spark, location).raw("claim_denials")
    records = notices.select(
        "denial_id",
        "claim_id",
        "denial_date",
        "denial_category",
        "denial_amount",
        "appeal_outcome",
        "payer_note",
    ).distinct()
    export_path = open_schema(spark, target).path("exports/denials")
    write_export(records, export_path)
    return read_export(spark, export_path, records.schema)


def merge_upsert(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Store the current claims and upsert the claim batch; return every claim with its `merge_action`."""
    layers = Layers(spark, location)
    claims = open_schema(spark, target).table("current_claims")
    claims.replace(
        current_claims(layers.records).drop("load_timestamp"), keys=["claim_id"]
    )
    changes = claims.merge(
        current_claims(layers.raw("claim_batch")), sequence="record_seq"
    )
    merged_df = claims.read().join(changes, "claim_id", "left")
    return merged_df.withColumn(
        "merge_action", F.coalesce("row_change", F.lit("kept"))
    ).drop("row_change")


def add_column(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Store the members, add the audit column `created_at` to the stored table, then backfill it."""
    members = open_schema(spark, target).table("bronze_members")
    members.replace(Layers(spark, location).members)
    members.add_column("created_at", TimestampNTZType())
    refresh.fill_missing_times(members, "created_at", run_time)
    return members.read()


def update_where(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill the stored claims' null load timestamps, then rerun as of the next month, which is a no-op."""
    bronze = refresh.get_or_create_table(
        open_schema(spark, target), "bronze_claims", Layers(spark, location).records
    )
    for backfill_time in (
        run_time,
        datetime.combine(month_start(run_time, 1), time(run_time.hour)),
    ):
        refresh.fill_missing_times(
            bronze, "load_timestamp", backfill_time, refresh.LOAD_TIME_BACKFILL
        )
    return bronze.read().select(
        "record_seq", "claim_id", "claim_status", "billed_amount", "load_timestamp"
    )


def read_as_of(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load, backfill and merge a temporary claims table; return each claim's values as of the three versions."""
    claims = _build_versioned_claims_table(spark, location, run_time)
    status = F.col("claim_status")
    paid_amount = F.col("paid_amount")
    load_timestamp = F.col("load_timestamp")
    v0_df = claims.read(0).select(
        "claim_id",
        F.lit(True).alias("in_v0"),
        status.alias("status_v0"),
        paid_amount.alias("paid_v0"),
        load_timestamp.alias("loaded_v0"),
    )
    v1_df = claims.read(1).select("claim_id", load_timestamp.alias("loaded_v1"))
    v2_df = claims.read(2).select(
        "claim_id", status.alias("status_v2"), paid_amount.alias("paid_v2")
    )
    return (
        v0_df.join(v1_df, "claim_id")
        .join(v2_df, "claim_id", "right")
        .fillna({"in_v0": False})
    )


def table_history(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load, backfill, merge and restore a temporary claims table; return the change counts for each version."""
    claims = _build_versioned_claims_table(spark, location, run_time)
    claims.restore(0)
    return describe_history(claims)


def record_version(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Add new provider rosters to the stored history and return the full history."""
    return record_new_rosters(
        open_schema(spark, target), Layers(spark, location).raw("provider_rosters")
    ).table.read()


def restore_version(
    spark: SparkSession, location: str, target: str | None = None, version: int = 0
) -> DataFrame:
    """Update the provider history, restore the roster at `version`, and return the full history."""
    history = record_new_rosters(
        open_schema(spark, target), Layers(spark, location).raw("provider_rosters")
    )
    if history.last_version >= 0:
        history.restore(version)
    return history.table.read()


def table_detail(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Create any missing bronze tables; return each bronze table's row, column and file counts and size in bytes."""
    schema = open_schema(spark, target)
    if missing_tables := [
        name for name in refresh.BRONZE_TABLES if not schema.table(name).exists()
    ]:
        refresh.copy_extracts(schema, location, missing_tables)
    return union_with_label(
        "table_name",
        {name: describe_files(schema.table(name)) for name in refresh.BRONZE_TABLES},
    )


def mask_columns(spark: SparkSession, location: str) -> DataFrame:
    """Return members per role, masking birth dates for roles without access to protected health information."""
    members = Layers(spark, location).members
    return union_with_label(
        "caller",
        {
            role: masked(members, PROTECTED_COLUMNS, groups)
            for role, groups in ROLES.items()
        },
    )


def serve_masked(
    spark: SparkSession, location: str, statement: str = CLAIMS_BY_BIRTH_YEAR
) -> DataFrame:
    """Run a SQL statement as each role and as a guest; export each result and read it back.

    The statement reads `bronze_members` and `current_claims`, stored in a temporary schema.
    """
    layers = Layers(spark, location)
    schema = open_schema(spark, None)
    refresh.write_tables_concurrently(
        schema,
        {
            "bronze_members": layers.members,
            "current_claims": current_claims(layers.records),
        },
    )
    exports = {}
    for role, groups in (ROLES | {"guest": []}).items():
        caller = Caller(spark, schema.location, groups)
        export_path = schema.path(f"exports/{role}")
        caller.export(statement, export_path)
        exports[role] = read_export(spark, export_path, caller.sql(statement).schema)
    return union_with_label("caller", exports)


def _ingest(
    spark: SparkSession, location: str, target: str | None, only_feed: str | None = None
) -> Schema:
    lines = Layers(spark, location).raw("landing_lines")
    landing_dir = create_scratch_dir(spark, "landing")
    if only_feed:
        lines = lines.where(F.col("feed") == only_feed)
        Folder(spark, feed_folder(landing_dir, only_feed)).create()
    land_files(lines, landing_dir)
    schema = open_schema(spark, target)
    feeds.load_feeds(schema, landing_dir, only_feed)
    return schema


def _build_versioned_claims_table(
    spark: SparkSession, location: str, run_time: datetime
) -> Table:
    layers = Layers(spark, location)
    claims = open_schema(spark, None).table("current_claims")
    claims.replace(current_claims(layers.records), keys=["claim_id"])
    refresh.fill_missing_times(claims, "load_timestamp", run_time)
    batch_df = current_claims(layers.raw("claim_batch")).withColumn(
        "load_timestamp", F.lit(None)
    )
    claims.merge(batch_df, sequence="record_seq")
    return claims
