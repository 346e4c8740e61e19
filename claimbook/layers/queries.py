"""Entry points that each build one layer table from the data at `location`.

Those that persist a table write it to the schema at `target`, or to a temporary schema, and return its contents.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.layers import gold, refresh, silver
from claimbook.layers.access import Layers
from claimbook.operators.changes import apply_changes, merge_changes
from claimbook.operators.joins import filter_new_rows
from claimbook.periods import RUN_TIME, month_start
from claimbook.scratch import stage_as_parquet
from claimbook.sources.schema import open_schema


def dedupe_claims(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest valid record for each claim, with the bronze columns."""
    return silver.current_claims(Layers(spark, location).records)


def standardize_claims(spark: SparkSession, location: str) -> DataFrame:
    """Normalize claim codes and dates, including US-format dates, so equivalent values group together in reports."""
    return silver.standardize_codes_and_dates(Layers(spark, location).claims)


def build_silver_claims(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Clean, deduplicate and enrich the raw claims into `silver_claims`."""
    layers = Layers(spark, location)
    records = layers.raw("bronze_claims", keep_added_columns=True)
    return _write_table(
        silver.silver_claims(records, layers.providers, run_time),
        target,
        "silver_claims",
    )


def silver_rejects(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Record every raw claim row excluded from silver in `quarantine_claims`."""
    rejects = silver.rejected_records(Layers(spark, location).records)
    return _write_table(rejects, target, "quarantine_claims")


def build_denials(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Build `silver_denials`: each claim's current denial with its reason code and appeal status."""
    layers = Layers(spark, location)
    denials = silver.silver_denials(
        layers.raw("claim_denials"), layers.raw("denial_codes")
    )
    return _write_table(denials, target, "silver_denials")


def build_ar_aging(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Build `gold_ar_aging`: every open balance with its aging bucket and a denial-related flag."""
    layers = Layers(spark, location)
    balances = layers.raw("ar_balances")
    return _write_table(
        gold.ar_aging(balances, layers.claims_covering(balances)),
        target,
        "gold_ar_aging",
    )


def build_budget_actuals(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Build `gold_budget_actuals`: budget vs. actuals per month and department."""
    layers = Layers(spark, location)
    budget = gold.budget_actuals(
        layers.raw("budget_lines"), layers.raw("expense_postings")
    )
    return _write_table(budget, target, "gold_budget_actuals")


def build_kpi_daily(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Build `gold_kpi_daily`: claim counts, denial and collection rates, and days in AR per service date."""
    layers = Layers(spark, location)
    return _write_table(
        gold.kpi_daily(layers.claims, layers.balances), target, "gold_kpi_daily"
    )


def append_month_claims(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Create `bronze_claims` if missing and append the monthly batch twice; the second append is a no-op."""
    layers = Layers(spark, location)
    bronze = refresh.get_or_create_table(
        open_schema(spark, target), "bronze_claims", layers.records
    )
    for _ in range(2):
        refresh.append_new_records(bronze, layers.raw("claim_batch"))
    return bronze.read()


def upsert_month_kpi(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
    months: int = 2,
) -> DataFrame:
    """Write the monthly KPIs, then recompute the last `months` months with the claim batch and upsert their rows."""
    layers = Layers(spark, location)
    schema = open_schema(spark, target)
    columns = [
        "claim_id",
        "record_seq",
        "service_month",
        "claim_status",
        "billed_amount",
        "paid_amount",
    ]
    claims = stage_as_parquet(layers.claims.select(columns))
    refresh.store(schema, refresh.MONTHLY_KPI, gold.kpi_monthly(claims))

    report_months = [month_start(run_time, offset) for offset in range(-months, 0)]
    new_records = filter_new_rows(
        layers.raw("claim_batch"), layers.records, "record_seq"
    )
    incoming_claims = stage_as_parquet(
        silver.with_claim_dates(silver.current_claims(new_records)).select(columns)
    )
    changes = merge_changes(claims, incoming_claims, ["claim_id"], "record_seq")
    recent_claims = stage_as_parquet(
        apply_changes(claims, changes, ["claim_id"]).where(
            F.col("service_month").isin(report_months)
        )
    )
    for month in report_months:
        refresh.merge_month_kpi(schema, recent_claims, month)
    return schema.read(refresh.MONTHLY_KPI)


def _write_table(rows: DataFrame, target: str | None, table_name: str) -> DataFrame:
    schema = open_schema(rows.sparkSession, target)
    refresh.store(schema, table_name, rows)
    return schema.read(table_name)
