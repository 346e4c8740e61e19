"""The gold layer: accounts receivable (AR) aging, budget vs. actuals, and daily and monthly KPIs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.claims import DENIED, PAID, count_status, has_status
from claimbook.functions.dates import iso_date
from claimbook.functions.exact import mean, percent, ratio
from claimbook.functions.receivables import aging_bucket
from claimbook.operators.joins import lookup_join
from claimbook.sources.extracts import MONEY

# The month-end close has no AR data, so its monthly KPI row uses this planning assumption.
PLANNED_DAYS_IN_AR = 40.0


def with_aging_bucket(balances: DataFrame) -> DataFrame:
    """Add an `aging_bucket` column to the open balances."""
    return balances.withColumn("aging_bucket", aging_bucket(F.col("days_outstanding")))


def ar_aging(balances: DataFrame, claims: DataFrame) -> DataFrame:
    """Return every open balance with its aging bucket and a flag for whether its claim is currently denied."""
    denied_claims = claims.where(has_status(DENIED)).select(
        "claim_id", F.lit(True).alias("is_denied")
    )
    return lookup_join(with_aging_bucket(balances), denied_claims, ["claim_id"]).select(
        "ar_id",
        "claim_id",
        "member_id",
        "provider_id",
        "service_date",
        "balance_amount",
        "lob",
        "state",
        "aging_bucket",
        "days_outstanding",
        "recovery_score",
        F.col("is_denied").isNotNull().alias("denial_related"),
        "last_worked_date",
    )


def ledger_entries(
    budget_lines: DataFrame, postings: DataFrame, *extra_columns: str
) -> DataFrame:
    """Union budget lines and deduplicated postings into rows with `budget` and `actual` columns, one set to 0.

    Aggregating the union avoids a full outer join. `extra_columns` must exist in both inputs.
    """
    keys = [
        F.col("fiscal_year").alias("year"),
        F.col("fiscal_month").alias("month"),
        "department",
        *extra_columns,
    ]
    budgets = budget_lines.select(
        *keys, F.zeroifnull("budget_amount").alias("budget"), F.lit(0).alias("actual")
    )
    actuals = postings.select(
        "posting_id",
        *keys,
        F.lit(0).alias("budget"),
        F.zeroifnull("amount").alias("actual")
    )
    return budgets.unionByName(actuals.distinct().drop("posting_id"))


def budget_actuals(budget_lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Compute budget, actuals and variance for each fiscal month and department present in either input."""
    budget, actual = F.sum("budget"), F.sum("actual")
    return (
        ledger_entries(budget_lines, postings)
        .groupBy("year", "month", "department")
        .agg(
            budget.cast(MONEY).alias("budget_amount"),
            actual.cast(MONEY).alias("actual_amount"),
            (actual - budget).cast(MONEY).alias("variance_amount"),
            percent(actual - budget, budget).cast("double").alias("variance_pct"),
        )
        .select(F.format_string("%d-%02d", "year", "month").alias("period"), "*")
    )


def daily_claim_kpis(claims: DataFrame) -> DataFrame:
    """Compute claim counts and denial and collection rates (as fractions) per service date."""
    return _claim_kpis_by(claims, "service_date_dt")


def kpi_daily(claims: DataFrame, balances: DataFrame) -> DataFrame:
    """Return `daily_claim_kpis` with the average days outstanding of open balances for each service date."""
    ar_days = balances.groupBy("service_date").agg(
        mean("days_outstanding", 1).cast("double").alias("days_in_ar")
    )
    ar_days = ar_days.select(
        iso_date(F.col("service_date")).alias("kpi_date"), "days_in_ar"
    )
    return _format_kpi_rows(
        daily_claim_kpis(claims).join(ar_days, "kpi_date", "left"), F.col("days_in_ar")
    )


def kpi_monthly(claims: DataFrame) -> DataFrame:
    """Return one KPI row per service month with claims, dated the first of the month."""
    return _format_kpi_rows(
        _claim_kpis_by(claims, "service_month"), F.lit(PLANNED_DAYS_IN_AR)
    )


def month_kpi(claims: DataFrame, month: date) -> DataFrame:
    """Return the KPI row for a single month, even if it has no claims."""
    totals = claims.where(F.col("service_month") == month).agg(
        F.lit(month).alias("kpi_date"), *_claim_kpi_aggregates()
    )
    return _format_kpi_rows(totals, F.lit(PLANNED_DAYS_IN_AR))


def _claim_kpi_aggregates() -> list[Column]:
    return [
        ratio(count_status(DENIED), F.count("*"), 4)
        .cast("double")
        .alias("denial_rate"),
        ratio(F.sum("paid_amount"), F.sum("billed_amount"), 4)
        .cast("double")
        .alias("collection_rate"),
        F.count("*").alias("claims_received"),
        count_status(PAID).alias("claims_paid"),
        count_status(DENIED).alias("claims_denied"),
    ]


def _claim_kpis_by(claims: DataFrame, date_col: str) -> DataFrame:
    return (
        claims.where(F.col(date_col).isNotNull())
        .groupBy(F.col(date_col).alias("kpi_date"))
        .agg(*_claim_kpi_aggregates())
    )


def _format_kpi_rows(totals: DataFrame, days_in_ar: Column) -> DataFrame:
    return totals.select(
        "kpi_date",
        F.year("kpi_date").alias("year"),
        F.month("kpi_date").alias("month"),
        "denial_rate",
        "collection_rate",
        days_in_ar.alias("avg_days_in_ar"),
        "claims_received",
        "claims_paid",
        "claims_denied",
    )
