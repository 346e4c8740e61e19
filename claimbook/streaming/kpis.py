"""Incremental updates to monthly KPIs and the denial-rate warning from streaming claims, before month-end close.

A streaming aggregate can only add, but a correction must retract its claim's previous contribution, however
old. Each claim's current contribution is therefore stored in a narrow table whose changes are applied to the KPIs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.functions.claims import DENIED, count_status
from claimbook.functions.exact import decimals_to_doubles, percent
from claimbook.layers.silver import current_claims, with_claim_dates
from claimbook.operators.joins import filter_new_rows
from claimbook.operators.stacking import union_all
from claimbook.quality.checks import is_plausible_denial_rate
from claimbook.sources.extracts import SCHEMAS
from claimbook.sources.schema import Schema
from claimbook.streaming.runner import (
    MAX_BYTES_PER_BATCH,
    run_available_now,
    stream_parquet,
)

CONTRIBUTIONS_TABLE = "silver_kpi_contributions"
RUNNING_KPI_TABLE = "gold_kpi_running"

_GROUP_COLUMNS = ("service_month", "lob")
_SUM_COLUMNS = (
    "total_claims",
    "denied_claims",
    "claims_with_payment",
    "billed",
    "paid",
)


def follow_monthly_kpis(
    schema: Schema,
    inbox: str,
    known_records: DataFrame,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> None:
    """Stream new records from `inbox` and update the KPIs after each micro-batch.

    The first run is seeded from `known_records`. Records whose `record_seq` appears there are skipped as duplicates.
    """
    contributions = schema.table(CONTRIBUTIONS_TABLE)
    if not contributions.exists():
        contributions.replace(
            _contributions(known_records),
            keys=["claim_id"],
            partition_by=["service_month"],
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        contributions.merge(
            _contributions(filter_new_rows(batch_df, known_records, "record_seq")),
            sequence="record_seq",
        )
        refresh_running_kpis(schema)

    records = stream_parquet(
        schema.spark, inbox, SCHEMAS["claim_batch"], max_bytes_per_batch
    )
    run_available_now(records, schema, "claim_kpis", process_batch)
    refresh_running_kpis(schema)


def refresh_running_kpis(schema: Schema) -> None:
    """Incrementally refresh the KPIs per month and line of business from the contributions table.

    The KPI table stores the sums behind its rates and a commit marker for the last processed version. Folders
    replaced since then are subtracted and new ones added exactly once, even if a batch is replayed.
    """
    contributions = schema.table(CONTRIBUTIONS_TABLE)
    kpis = schema.table(RUNNING_KPI_TABLE)
    processed_version = kpis.mark(CONTRIBUTIONS_TABLE)
    latest_version = contributions.version().number
    if processed_version == latest_version:
        return
    if processed_version is None:
        sums = _signed_sums(contributions.read(latest_version), sign=1)
    else:
        removed_df = contributions.read_unshared(processed_version, latest_version)
        added_df = contributions.read_unshared(latest_version, processed_version)
        partial_sums = union_all(
            [
                kpis.read().select(*_GROUP_COLUMNS, *_SUM_COLUMNS),
                _signed_sums(removed_df, sign=-1),
                _signed_sums(added_df, sign=1),
            ]
        )
        sums = (
            partial_sums.groupBy(*_GROUP_COLUMNS)
            .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
            .where("total_claims > 0")
        )

    paid = F.when(F.col("claims_with_payment") > 0, F.col("paid"))
    rates = {
        "denial_rate_pct": percent("denied_claims", "total_claims"),
        "collection_rate_pct": percent(paid, "billed"),
    }
    kpi_df = sums.withColumns(rates).withColumn(
        "rate_warning", ~is_plausible_denial_rate(F.col("denial_rate_pct"))
    )
    kpis.replace(kpi_df, marks={CONTRIBUTIONS_TABLE: latest_version})


def read_running_kpis(schema: Schema) -> DataFrame:
    """Return the current KPIs per month and line of business, without the intermediate sums."""
    return decimals_to_doubles(
        schema.read(RUNNING_KPI_TABLE).drop("claims_with_payment", "billed", "paid")
    )


def _contributions(records: DataFrame) -> DataFrame:
    claims = with_claim_dates(current_claims(records))
    return claims.select(
        "claim_id",
        "record_seq",
        *_GROUP_COLUMNS,
        "claim_status",
        "billed_amount",
        "paid_amount"
    )


def _signed_sums(claims: DataFrame, sign: int) -> DataFrame:
    agg_exprs = (
        F.count("*"),
        count_status(DENIED),
        F.count("paid_amount"),
        F.sum("billed_amount"),
        F.sum("paid_amount"),
    )
    claims_with_month = claims.where(F.col("service_month").isNotNull())
    return claims_with_month.groupBy(*_GROUP_COLUMNS).agg(
        *[(expr * sign).alias(name) for name, expr in zip(_SUM_COLUMNS, agg_exprs)]
    )
