"""Write and refresh the medallion layer tables. All operations are idempotent."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.concurrency import run_concurrently
from claimbook.functions.dates import timestamp_ntz_lit
from claimbook.layers import gold, silver
from claimbook.operators.changes import apply_changes, diff_snapshots
from claimbook.operators.joins import lookup_join, filter_new_rows
from claimbook.scratch import stage_as_parquet
from claimbook.sources.extracts import fingerprint, read_extract
from claimbook.sources.schema import Schema
from claimbook.sources.tables import CommitMarkers, Table

BRONZE_TABLES = ("bronze_claims", "bronze_members", "bronze_providers")
MONTHLY_KPI = "gold_kpi_monthly"

TABLE_KEYS = {
    "bronze_members": ["member_id"],
    "bronze_providers": ["provider_id"],
    "silver_claims": ["claim_id"],
    "silver_denials": ["claim_id"],
    "quarantine_claims": ["record_seq"],
    "gold_ar_aging": ["ar_id"],
    "gold_budget_actuals": ["year", "month", "department"],
    "gold_kpi_daily": ["kpi_date"],
    MONTHLY_KPI: ["kpi_date"],
}

# Partition by service month so that period reports benefit from partition pruning.
PARTITION_COLUMNS = {"silver_claims": ["service_month"]}

# Operation name for a bronze update that only backfills load timestamps. It does not require a silver rebuild.
LOAD_TIME_BACKFILL = "backfill"


def store(
    schema: Schema,
    name: str,
    rows: DataFrame,
    marks: CommitMarkers | None = None,
    operation: str = "write",
) -> None:
    """Create or replace a table using its configured keys and partition columns."""
    is_load_time_null = F.isnull("load_timestamp") if name == "bronze_claims" else None
    keys = TABLE_KEYS.get(name, ())
    partition_by = PARTITION_COLUMNS.get(name, ())
    # Silver claims were just shuffled for the provider join. Repartitioning by month would add another full shuffle.
    repartition = name != "silver_claims"
    schema.table(name).replace(
        rows, keys, partition_by, marks, operation, is_load_time_null, repartition
    )


def get_or_create_table(schema: Schema, name: str, rows: DataFrame) -> Table:
    """Return the named table, creating it from `rows` if it does not exist."""
    if not schema.table(name).exists():
        store(schema, name, rows)
    return schema.table(name)


def write_tables_concurrently(
    schema: Schema, tables: Mapping[str, DataFrame], marks: CommitMarkers | None = None
) -> None:
    """Create or replace multiple tables concurrently."""
    run_concurrently(
        schema.spark,
        [partial(store, schema, name, df, marks) for name, df in tables.items()],
    )


def copy_extracts(
    schema: Schema, location: str, names: Sequence[str], start_over: bool = False
) -> None:
    """Ingest the extracts at `location` whose files have changed since the last load.

    Each extract overwrites its table, except for claims. That table is the audit trail and may contain batches
    missing from the extract, so only new records are appended. `start_over` forces an overwrite of every table.
    """

    def copy_extract(name: str) -> None:
        table = schema.table(name)
        marks = {"extract": fingerprint(schema.spark, location, name)}
        if table.mark("extract") == marks["extract"] and not start_over:
            return
        extract_df = read_extract(
            schema.spark, location, name, keep_added_columns=name in BRONZE_TABLES
        )
        if name == "bronze_claims" and table.exists() and not start_over:
            add_missing_columns(table, extract_df)
            append_new_records(table, extract_df, marks)
        else:
            store(schema, name, extract_df, marks)

    run_concurrently(schema.spark, [partial(copy_extract, name) for name in names])


def add_missing_columns(table: Table, rows: DataFrame) -> None:
    """Add any columns of `rows` that are missing from the table schema."""
    for field in rows.schema:
        if field.name not in table.version().schema.names:
            table.add_column(field.name, field.dataType)


def append_new_records(
    bronze: Table, batch: DataFrame, marks: CommitMarkers | None = None
) -> None:
    """Append only records not already in bronze, so reruns and resent records do not create duplicates."""
    bronze.append(filter_new_rows(batch, bronze.read(), "record_seq"), marks)


def fill_missing_times(
    table: Table, column: str, run_time: datetime, operation: str = "update"
) -> None:
    """Backfill nulls in an audit timestamp column with `run_time`."""
    table.update(
        F.col(column).isNull(), {column: timestamp_ntz_lit(run_time)}, operation
    )


def refresh_silver_claims(
    schema: Schema, run_time: datetime, incremental: bool = True
) -> None:
    """Refresh `silver_claims` from the bronze claims and providers tables.

    Silver's commit markers record the last processed version of each source. An incremental refresh updates claims
    whose provider has since changed and upserts newly appended records, including those from an interrupted run.
    New bronze columns are null in all older records, so they are simply added to silver. Any other change to
    bronze claims triggers a full rebuild, because an incremental refresh would give a different result.
    """
    bronze, providers, target = map(
        schema.table, ("bronze_claims", "bronze_providers", "silver_claims")
    )
    marks = {
        "bronze_claims": bronze.version().number,
        "bronze_providers": providers.version().number,
    }
    new_folders = (
        _appended_folders(bronze, target.mark("bronze_claims")) if incremental else None
    )
    if new_folders is None:
        store(
            schema,
            "silver_claims",
            silver.silver_claims(bronze.read(), providers.read(), run_time),
            marks,
        )
        return
    _evolve_silver_schema(target, bronze)
    if target.mark("bronze_providers") != marks["bronze_providers"]:
        _apply_provider_changes(target, providers, run_time)
    if new_folders:
        updates = silver.silver_claims(
            bronze.read_folders(bronze.version(), new_folders),
            providers.read(),
            run_time,
        )
        target.merge(updates, sequence="record_seq", marks=marks)


def merge_month_kpi(schema: Schema, claims: DataFrame, month: date) -> None:
    """Recompute a month's KPI row and upsert it into the monthly KPI table.

    The table has only one row per month, so it is rewritten in full.
    """
    kpi_table = schema.table(MONTHLY_KPI)
    kpi_df = gold.month_kpi(claims, month)
    merged = (
        apply_changes(kpi_table.read(), kpi_df, ["kpi_date"])
        if kpi_table.exists()
        else kpi_df
    )
    store(schema, MONTHLY_KPI, merged, operation="merge")


def _evolve_silver_schema(claims: Table, bronze: Table) -> None:
    """Add new bronze columns to silver, matching the column order of a full rebuild."""
    existing_columns = claims.version().schema.names
    for position, field in enumerate(bronze.version().schema):
        if field.name not in existing_columns:
            claims.add_column(field.name, field.dataType, position)


def _apply_provider_changes(
    claims: Table, providers: Table, run_time: datetime
) -> None:
    """Re-enrich claims whose provider was inserted, updated or deleted since the last processed version."""
    old_version = claims.mark("bronze_providers")
    new_version = providers.version().number
    old_df, new_df = (
        providers.read(v).select("provider_id", *silver.PROVIDER_COLUMNS)
        for v in (old_version, new_version)
    )
    provider_changes = stage_as_parquet(diff_snapshots(old_df, new_df, ["provider_id"]))
    affected = lookup_join(
        claims.read(), provider_changes, ["provider_id"], "left_semi"
    ).drop(*silver.PROVIDER_COLUMNS)
    enriched = silver.with_provider(affected, new_df).withColumn(
        "silver_load_ts", timestamp_ntz_lit(run_time)
    )
    claims.merge(enriched, marks={"bronze_providers": new_version}, operation="update")


def _appended_folders(bronze: Table, since_version: int | None) -> list[str] | None:
    """Return the folders appended after `since_version`, or None if it is unset or other changes require a rebuild."""
    if since_version is None:
        return None
    version_pairs = list(
        pairwise(map(bronze.version, range(since_version, bronze.version_count())))
    )
    if any(
        curr.operation not in ("append", "add_column", "compact", LOAD_TIME_BACKFILL)
        for _, curr in version_pairs
    ):
        return None
    return [
        folder
        for prev, curr in version_pairs
        if curr.operation == "append"
        for folder in curr.folders_beyond(prev)
    ]
