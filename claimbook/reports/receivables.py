"""Accounts receivable (AR) reports: aging, risk, expected recovery and collection priorities."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimbook.functions.claims import has_invalid_amount, is_valid_record
from claimbook.functions.dates import iso_date
from claimbook.functions.exact import decimals_to_doubles, mean, percent, total
from claimbook.functions.receivables import (
    HIGH_VALUE,
    POOR_SCORE,
    bucket_order,
    expected_collection,
    expected_writeoff,
    is_critical,
    is_doubtful,
    is_oldest,
    is_unlikely_to_recover,
)
from claimbook.operators.joins import lookup_join
from claimbook.operators.key_filter import split_by_keys
from claimbook.operators.ranking import with_running_totals
from claimbook.scratch import stage_as_parquet
from claimbook.sources.extracts import MONEY


def ar_claim_denial_detail(
    balances: DataFrame, claims: DataFrame, denials: DataFrame
) -> DataFrame:
    """Join open balances to their claims and any denials, dropping balances with no matching claim."""
    balance_df = balances.select(
        "claim_id", "ar_id", "aging_bucket", "balance_amount", "recovery_score"
    )
    claim_df = claims.select(
        "claim_id", "claim_status", "lob", "billed_amount", "paid_amount"
    )
    denial_df = denials.select(
        "claim_id", "denial_category", "carc_code", "is_appealed"
    )
    return lookup_join(
        lookup_join(balance_df, claim_df, ["claim_id"], "inner"),
        denial_df,
        ["claim_id"],
    ).drop("claim_id")


def ar_audit_trail(balances: DataFrame, records: DataFrame) -> DataFrame:
    """Join each open balance to its claim's deduplicated bronze records and classify each record.

    A record is `current` if retained in silver, `invalid` if it lacks a positive billed amount, and otherwise `superseded`.
    A balance with no matching record appears once, as `no_source`. Duplicates are counted before the joins.
    """
    detail_cols = ["claim_status", "billed_amount", "paid_amount", "load_timestamp"]
    matched, _ = split_by_keys(
        records.where(F.isnotnull("claim_id")), balances, ["claim_id"]
    )
    deduped = stage_as_parquet(
        matched.groupBy("claim_id", "record_seq", *detail_cols).agg(
            F.count("*").alias("copies")
        )
    )
    latest_valid = (
        deduped.where(is_valid_record())
        .groupBy("claim_id")
        .agg(F.max("record_seq").alias("kept_seq"))
    )
    record_role = (
        F.when(F.isnull("record_seq"), "no_source")
        .when(has_invalid_amount(), "invalid")
        .when(F.col("record_seq") == F.col("kept_seq"), "current")
        .otherwise("superseded")
    )
    balance_df = balances.select("ar_id", "claim_id", "balance_amount")
    return balance_df.join(
        lookup_join(deduped, latest_valid, ["claim_id"]), "claim_id", "left"
    ).select(
        *balance_df.columns,
        "record_seq",
        record_role.alias("record_role"),
        F.zeroifnull("copies").alias("copies"),
        *detail_cols,
    )


def ar_bucket_share(balances: DataFrame) -> DataFrame:
    """Aggregate balances by aging bucket and line of business (LOB), with each LOB's share of the bucket's rounded totals."""
    bucket_total = F.sum("total_balance").over(Window.partitionBy("aging_bucket"))
    report = (
        balances.where(F.col("aging_bucket").isNotNull())
        .groupBy("aging_bucket", "lob")
        .agg(
            F.count("*").alias("record_count"),
            total("balance_amount").alias("total_balance"),
            mean("recovery_score", 4).alias("avg_recovery_score"),
            mean("days_outstanding", 1).alias("avg_days_out"),
        )
        .withColumn("pct_of_bucket", percent("total_balance", bucket_total))
    )
    return decimals_to_doubles(report).orderBy(bucket_order(), "lob")


def ar_at_risk_exposure(
    balances: DataFrame,
    providers: DataFrame,
    max_score: Decimal = POOR_SCORE,
    high_value: Decimal = HIGH_VALUE,
    min_exposure: Decimal = Decimal(50_000),
) -> DataFrame:
    """Aggregate at-risk balances by state, LOB and specialty, keeping groups whose total exceeds `min_exposure`."""
    at_risk = balances.where(is_unlikely_to_recover(max_score))
    report = (
        lookup_join(
            at_risk, providers.select("provider_id", "specialty"), ["provider_id"]
        )
        .groupBy("state", "lob", "specialty")
        .agg(
            F.count("*").alias("high_risk_count"),
            F.count_if(F.col("balance_amount") > high_value).alias("high_value_count"),
            total("balance_amount").alias("total_at_risk_balance"),
            mean("recovery_score", 4).alias("avg_recovery_score"),
            mean("days_outstanding", 1).alias("avg_days_outstanding"),
        )
        .where(F.col("total_at_risk_balance") > min_exposure)
    )
    return decimals_to_doubles(report).orderBy(
        F.desc("total_at_risk_balance"), "state", "lob", "specialty"
    )


def ar_critical_by_state(
    balances: DataFrame, claims: DataFrame, providers: DataFrame
) -> DataFrame:
    """Summarize doubtful and critical balances by claim state, largest critical balance first.

    Only balances with a matching claim and provider are included.
    """
    doubtful = balances.where(is_doubtful()).drop("state")
    provider_matched = lookup_join(
        doubtful, providers.select("provider_id"), ["provider_id"], "left_semi"
    )
    report = (
        lookup_join(
            provider_matched, claims.select("claim_id", "state"), ["claim_id"], "inner"
        )
        .groupBy("state")
        .agg(
            F.count("*").alias("total_at_risk"),
            F.count_if(is_critical()).alias("critical_count"),
            F.sum(F.when(is_critical(), F.col("balance_amount")).otherwise(0)).alias(
                "critical_balance"
            ),
        )
    )
    return decimals_to_doubles(report).orderBy(F.desc("critical_balance"), "state")


def ar_high_risk_by_state(balances: DataFrame) -> DataFrame:
    """Count critical balances by the state on the balance, including those with no matching claim."""
    return (
        balances.where(is_critical())
        .groupBy("state")
        .agg(F.count("*").alias("high_risk_count"))
        .orderBy(F.desc("high_risk_count"), "state")
    )


def ar_at_risk_by_provider(
    balances: DataFrame, providers: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top `count` providers by total at-risk balance, excluding IDs missing from `providers`."""
    provider_totals = (
        balances.where(is_unlikely_to_recover())
        .groupBy("provider_id")
        .agg(
            F.count("*").alias("at_risk_count"),
            F.sum("balance_amount").alias("at_risk_balance"),
        )
    )
    report = providers.select("provider_id", "provider_name", "specialty").join(
        provider_totals, "provider_id"
    )
    return decimals_to_doubles(
        report.orderBy(F.desc_nulls_last("at_risk_balance"), "provider_id").limit(count)
    )


def ar_recovery_waterfall(balances: DataFrame) -> DataFrame:
    """Compute expected collections and write-offs by aging bucket and LOB, with cumulative collections per LOB.

    Buckets are ordered from newest to oldest, nulls first. Running totals and percentages use the rounded sums
    so they reconcile with the reported values.
    """
    lob_window = Window.partitionBy("lob")
    cumulative_collections = F.sum("expected_collections").over(
        lob_window.orderBy(bucket_order())
    )
    report = (
        balances.groupBy("aging_bucket", "lob")
        .agg(
            F.count("*").alias("record_count"),
            F.sum("balance_amount").alias("total_balance"),
            mean("recovery_score", 4).alias("avg_recovery_score"),
            total(expected_collection(), 2).alias("expected_collections"),
            total(expected_writeoff(), 2).alias("expected_writeoff"),
        )
        .withColumn("cumulative_expected_collections", cumulative_collections)
        .withColumn(
            "cumulative_recovery_pct_of_ar",
            percent(
                "cumulative_expected_collections",
                F.sum("total_balance").over(lob_window),
            ),
        )
        .withColumn(
            "bucket_recovery_pct", percent("expected_collections", "total_balance")
        )
    )
    return decimals_to_doubles(report).orderBy("lob", bucket_order())


def ar_writeoff_concentration(
    balances: DataFrame, limit_pct: Decimal = Decimal(60)
) -> DataFrame:
    """Compute the oldest aging bucket's share of each LOB's expected write-off, flagging shares above `limit_pct`."""
    report = (
        balances.groupBy("lob")
        .agg(
            F.zeroifnull(total(expected_writeoff(), 2)).alias("expected_writeoff"),
            F.zeroifnull(total(F.when(is_oldest(), expected_writeoff()), 2)).alias(
                "oldest_writeoff"
            ),
        )
        .withColumn(
            "concentration_pct", percent("oldest_writeoff", "expected_writeoff")
        )
        .withColumn(
            "is_high_concentration",
            F.coalesce(F.col("concentration_pct") > limit_pct, F.lit(False)),
        )
    )
    return decimals_to_doubles(report).orderBy("lob")


def ar_neglected_balances(
    balances: DataFrame, as_of: date, max_idle_days: int = 30
) -> DataFrame:
    """Summarize debit balances with no recorded activity in the last `max_idle_days` days, by state and aging bucket."""
    idle_days = F.datediff(F.lit(as_of), iso_date(F.col("last_worked_date")))
    is_neglected = F.coalesce(idle_days > max_idle_days, F.lit(True))
    report = (
        balances.where(F.col("balance_amount") > 0)
        .groupBy("state", "aging_bucket")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(is_neglected).alias("neglected_count"),
            percent(F.count_if(is_neglected), F.count("*")).alias("neglected_pct"),
            F.zeroifnull(total(F.when(is_neglected, expected_collection()), 2)).alias(
                "neglected_recoverable"
            ),
        )
    )
    return decimals_to_doubles(report).orderBy(
        F.desc("neglected_recoverable"), "state", bucket_order()
    )


def ar_follow_up_worklist(balances: DataFrame) -> DataFrame:
    """Rank scored debit balances within each state by expected collection amount and add a running total."""
    eligible_balances = balances.where(
        (F.col("balance_amount") > 0) & F.col("recovery_score").isNotNull()
    ).select(
        "ar_id",
        "state",
        "claim_id",
        "balance_amount",
        expected_collection().cast(MONEY).alias("net_recoverable"),
    )
    worklist = with_running_totals(
        eligible_balances,
        groups=["state"],
        order=[F.desc("net_recoverable"), F.asc("ar_id")],
        totals={
            "priority": F.lit(1),
            "cumulative_recoverable": F.col("net_recoverable"),
        },
    )
    return worklist.withColumn(
        "cumulative_recoverable", F.col("cumulative_recoverable").cast(MONEY)
    )
