"""Entry points that run a job end to end from the raw extracts at `location`.

Each writes to the schema at `target`, or to a temporary one, and returns a result read from that schema.
"""

from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.functions.dates import timestamp_ntz_lit
from claimbook.layers import refresh
from claimbook.layers.access import Layers
from claimbook.operators.stacking import union_with_label
from claimbook.periods import (
    NEXT_RUN_TIME,
    REMITTANCES_START,
    REPORT_YEAR,
    RUN_TIME,
    month_start,
)
from claimbook.plans import load, posting, workflow
from claimbook.plans.close import INCREMENTAL, close_from_landing, close_month
from claimbook.reports import dashboard
from claimbook.reports.payments import cash_reconciliation
from claimbook.scratch import create_scratch_dir
from claimbook.sources.extracts import MONEY
from claimbook.sources.files import Folder
from claimbook.sources.landing import feed_folder, land_files
from claimbook.sources.schema import Schema, open_schema

FIRST_POSTING_AT = datetime(2025, 4, 1)


class _SimulatedFailure(Exception):
    """Raised to interrupt a close deliberately and test its recovery."""


def initial_load(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build all eight bronze, silver and gold tables; return each one's row count and control total."""
    schema = open_schema(spark, target)
    load.load_all_tables(schema, Layers(spark, location), run_time)
    return load.control_totals(schema)


def month_end_close(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    mode: str = INCREMENTAL,
    month: date | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Close a month with the pending claim batch; return its summary by line of business.

    The schema at `target` must already be loaded. A temporary schema is initialized with the claim tables.
    """
    inputs = Layers(spark, location)
    schema = Schema(spark, target) if target else _schema_before_close(inputs, run_time)
    return close_month(schema, inputs.raw("claim_batch"), run_time, mode, month)


def close_landed_month(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    landing: str | None = None,
    mode: str = INCREMENTAL,
    month: date | None = None,
    run_time: datetime = NEXT_RUN_TIME,
) -> DataFrame:
    """Close a month from the claim files in `landing`; return a summary of that month and any others affected.

    The schema at `target` must already be loaded. A temporary schema is initialized by closing the previous month
    with the pending batch. Without `landing`, the archived claim lines are written as files to a temporary folder.
    """
    inputs = Layers(spark, location)
    if target:
        schema = Schema(spark, target)
    else:
        previous_run_time = datetime.combine(month_start(run_time, -1), run_time.time())
        schema = open_schema(spark, None)
        refresh.copy_extracts(schema, location, refresh.BRONZE_TABLES)
        close_month(schema, inputs.raw("claim_batch"), previous_run_time)
    if not landing:
        landing = create_scratch_dir(spark, "landing")
        Folder(spark, feed_folder(landing, "claims")).create()
        land_files(
            inputs.raw("landing_lines").where(F.col("feed") == "claims"), landing
        )
    return close_from_landing(schema, landing, run_time, mode, month)


def post_remittances(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    first_run_at: datetime = FIRST_POSTING_AT,
    remitted_since: date = REMITTANCES_START,
) -> DataFrame:
    """Post the 835 files to the claim ledger and return its reconciliation against the claims' paid amounts.

    Posting runs three times: for files that landed before `first_run_at`, for the rest, and as a no-op rerun.
    """
    inputs = Layers(spark, location)
    schema = open_schema(spark, target)
    files = inputs.raw("remittance_files")
    for landed_files in (
        files.where(F.col("landed_at") < timestamp_ntz_lit(first_run_at)),
        files,
        files,
    ):
        posting.post_new_files(schema, landed_files)
    reconciliation = cash_reconciliation(
        schema.read(posting.LEDGER), inputs.claims, remitted_since
    )
    refresh.store(schema, posting.RECONCILIATION, reconciliation)
    return schema.read(posting.RECONCILIATION)


def month_end_close_restart(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Test recovery in a temporary schema: interrupt a close after its bronze write, restart it, then rerun it.

    Returns the size of the stored tables before the close, after the restart and after the rerun.
    """
    inputs = Layers(spark, location)
    schema = _schema_before_close(inputs, run_time)
    batch = inputs.raw("claim_batch")
    month = month_start(run_time, -1)

    def simulate_failure(table_name: str) -> None:
        raise _SimulatedFailure(table_name)

    stages = {"before": _close_status(schema, month)}
    with suppress(_SimulatedFailure):
        close_month(schema, batch, run_time, on_published=simulate_failure)
    for stage in ("restarted", "rerun"):
        close_month(schema, batch, run_time)
        stages[stage] = _close_status(schema, month)
    return union_with_label("stage", stages)


def month_end_workflow(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    mode: str = INCREMENTAL,
    month: date | None = None,
    run_time: datetime = RUN_TIME,
    load_timeout_seconds: int | None = None,
    year: int = REPORT_YEAR,
    start_over: bool = False,
) -> DataFrame:
    """Load, close the month, rebuild gold and refresh the dashboard for `year`; return the stored claims trend.

    A changed claims extract appends to the stored records, or overwrites them if `start_over` is set.
    """
    schema = open_schema(spark, target)
    tasks = workflow.month_end_tasks(
        schema, location, run_time, mode, month, load_timeout_seconds, year, start_over
    )
    workflow.run_tasks(schema, tasks, run_time)
    return schema.read("ds_claims_trend").orderBy("service_month", "lob")


def ds_refresh(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Recompute and store the five dashboard datasets; return each one's row count and control total."""
    schema = open_schema(spark, target)
    load.refresh_dashboard(schema, Layers(spark, location), year)
    return dashboard.control_totals(
        {name: schema.read(name) for name in dashboard.CONTROL_COLUMNS}
    )


def _schema_before_close(inputs: Layers, run_time: datetime) -> Schema:
    schema = open_schema(inputs.spark, None)
    refresh.copy_extracts(schema, inputs.location, refresh.BRONZE_TABLES)
    refresh.refresh_silver_claims(schema, run_time)
    return schema


def _close_status(schema: Schema, month: date) -> DataFrame:
    """Return a one-row summary of the current tables. Versions are immutable, so it is safe to evaluate later."""
    kpis = schema.table(refresh.MONTHLY_KPI)
    kpi_rows, month_claims = F.lit(0), F.lit(None)
    if kpis.exists():
        month_kpis = kpis.read().where(F.col("kpi_date") == month)
        kpi_rows, month_claims = (
            month_kpis.agg(expr).scalar()
            for expr in (F.count("*"), F.max("claims_received"))
        )
    silver = schema.read("silver_claims").agg(
        F.count("*").alias("rows"), F.sum("billed_amount").alias("billed")
    )
    return silver.select(
        schema.read("bronze_claims").agg(F.count("*")).scalar().alias("bronze_rows"),
        F.col("rows").alias("silver_rows"),
        F.col("billed").cast(MONEY).alias("silver_billed"),
        kpi_rows.cast("long").alias("month_kpi_rows"),
        month_claims.cast("long").alias("month_claims"),
    )
