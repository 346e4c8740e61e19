"""Load the raw extracts into a schema and build every layer from them."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.concurrency import run_concurrently
from claimbook.layers import gold, refresh, silver
from claimbook.layers.access import Layers
from claimbook.operators.stacking import union_with_label
from claimbook.periods import REPORT_YEAR
from claimbook.reports import dashboard
from claimbook.sources.extracts import MONEY
from claimbook.sources.schema import DraftSchema, Schema

# The eight tables of a loaded schema, each with the column summed to reconcile it against its source.
CONTROL_COLUMNS = {
    "bronze_members": None,
    "bronze_providers": None,
    "bronze_claims": "billed_amount",
    "silver_claims": "billed_amount",
    "silver_denials": "denial_amount",
    "gold_ar_aging": "balance_amount",
    "gold_budget_actuals": "actual_amount",
    "gold_kpi_daily": "claims_received",
}


def load_all_tables(schema: Schema, inputs: Layers, run_time: datetime) -> None:
    """Overwrite all eight tables, then backfill missing load timestamps in bronze.

    The backfill is written alongside the other tables but published last, so silver keeps the source timestamps.
    """
    refresh.copy_extracts(
        schema, inputs.location, refresh.BRONZE_TABLES, start_over=True
    )
    backfill_draft = DraftSchema(schema).table("bronze_claims")

    def build_claim_tables() -> None:
        refresh.refresh_silver_claims(schema, run_time, incremental=False)
        build_claim_gold(schema, inputs)

    jobs = [
        build_claim_tables,
        partial(build_denials, schema, inputs),
        partial(build_budget_actuals, schema, inputs),
        partial(
            refresh.fill_missing_times,
            backfill_draft,
            "load_timestamp",
            run_time,
            refresh.LOAD_TIME_BACKFILL,
        ),
    ]
    run_concurrently(schema.spark, jobs)
    backfill_draft.publish()


def build_denials(schema: Schema, inputs: Layers) -> None:
    """Rebuild `silver_denials`."""
    denials = silver.silver_denials(
        inputs.raw("claim_denials"), inputs.raw("denial_codes")
    )
    refresh.store(schema, "silver_denials", denials)


def build_budget_actuals(schema: Schema, inputs: Layers) -> None:
    """Rebuild `gold_budget_actuals`."""
    budget = gold.budget_actuals(
        inputs.raw("budget_lines"), inputs.raw("expense_postings")
    )
    refresh.store(schema, "gold_budget_actuals", budget)


def build_claim_gold(schema: Schema, inputs: Layers) -> None:
    """Rebuild `gold_ar_aging` and `gold_kpi_daily`, tagged with the `silver_claims` version they were built from."""
    version = schema.table("silver_claims").version().number
    claims = schema.table("silver_claims").read(version)
    balances = inputs.raw("ar_balances")
    tables = {
        "gold_ar_aging": gold.ar_aging(balances, claims),
        "gold_kpi_daily": gold.kpi_daily(claims, balances),
    }
    refresh.write_tables_concurrently(schema, tables, {"silver_claims": version})


def refresh_dashboard(schema: Schema, inputs: Layers, year: int = REPORT_YEAR) -> None:
    """Recompute the five dashboard datasets and write each to a table of the same name."""
    refresh.write_tables_concurrently(schema, dashboard.datasets(inputs, year))


def control_totals(schema: Schema) -> DataFrame:
    """Return the layer, row count and control total of each of the eight tables, read back from storage."""
    totals = {
        name: schema.read(name).agg(
            F.lit(name.partition("_")[0]).alias("layer"),
            F.count("*").alias("row_count"),
            (F.sum(column) if column else F.lit(None))
            .cast(MONEY)
            .alias("control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    }
    return union_with_label("table_name", totals)
