"""Revenue reports: claim volume, billing and collections."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.functions.claims import (
    DENIED,
    PAID,
    PENDING,
    collection_rate_pct,
    count_status,
    denial_rate_pct,
    has_status,
)
from claimbook.functions.dates import in_years
from claimbook.functions.exact import decimals_to_doubles, mean, percent, total
from claimbook.functions.series import label_by_threshold
from claimbook.layers.silver import claim_deltas
from claimbook.operators.joins import lookup_join
from claimbook.periods import REPORT_START, REPORT_YEAR
from claimbook.sources.extracts import MONEY


def claim_member_detail(records: DataFrame, members: DataFrame) -> DataFrame:
    """Enrich raw claim records with the member's name, dropping records with no matching member."""
    member_names = members.select(
        "member_id",
        F.concat("first_name", F.lit(" "), "last_name").alias("member_name"),
    )
    return lookup_join(records, member_names, ["member_id"], "inner").select(
        "claim_id",
        "member_name",
        "lob",
        "state",
        "claim_type",
        "billed_amount",
        "paid_amount",
        "claim_status",
        "denial_category",
    )


def claims_by_status(claims: DataFrame) -> DataFrame:
    """Aggregate claim counts and billed and paid amounts by status, most frequent first."""
    report = claims.groupBy("claim_status").agg(
        F.count("*").alias("claim_count"),
        F.sum("billed_amount").alias("total_billed"),
        F.sum("paid_amount").alias("total_paid"),
        mean("billed_amount", 2).alias("avg_billed_per_claim"),
    )
    return decimals_to_doubles(report).orderBy(F.desc("claim_count"), "claim_status")


def overall_rates(claims: DataFrame) -> DataFrame:
    """Return a single row with claim counts and the two main KPIs: denial rate and collection rate."""
    report = claims.agg(
        F.count("*").alias("total_claims"),
        count_status(DENIED).alias("denied_claims"),
        count_status(PAID).alias("paid_claims"),
        count_status(PENDING).alias("pending_claims"),
        denial_rate_pct().alias("denial_rate_pct"),
        collection_rate_pct().alias("collection_rate_pct"),
    )
    return decimals_to_doubles(report)


def monthly_volume(claims: DataFrame) -> DataFrame:
    """Aggregate claim volume, amounts and denial rate by service month.

    Claims with a missing or unparseable service date are grouped under a null month.
    """
    report = claims.groupBy("service_month").agg(
        F.count("*").alias("claims_submitted"),
        count_status(DENIED).alias("claims_denied"),
        total("billed_amount").alias("total_billed"),
        total("paid_amount").alias("total_collected"),
        denial_rate_pct().alias("denial_rate_pct"),
    )
    return decimals_to_doubles(report).orderBy("service_month")


def lob_summary(claims: DataFrame) -> DataFrame:
    """Aggregate claim volume, amounts, denial rate and collection rate by line of business (LOB), highest billed first."""
    report = claims.groupBy("lob").agg(
        F.count("*").alias("total_claims"),
        total("billed_amount").alias("total_billed"),
        total("paid_amount").alias("total_paid"),
        count_status(DENIED).alias("denied_claims"),
        denial_rate_pct().alias("denial_rate_pct"),
        collection_rate_pct().alias("collection_rate_pct"),
    )
    return decimals_to_doubles(report).orderBy(F.desc("total_billed"), "lob")


def state_financials(claims: DataFrame) -> DataFrame:
    """Break down each state's billed total into paid, member liability and uncollected amounts."""
    uncollected = (
        F.col("billed_amount") - F.col("paid_amount") - F.col("member_liability")
    )
    report = claims.groupBy("state").agg(
        F.count("*").alias("claim_count"),
        total("billed_amount").alias("total_billed"),
        total("paid_amount").alias("total_paid"),
        total("member_liability").alias("total_member_liability"),
        total(uncollected).alias("total_uncollected"),
        collection_rate_pct().alias("collection_rate_pct"),
    )
    return decimals_to_doubles(report).orderBy(F.desc("total_billed"), "state")


def monthly_revenue_by_lob(claims: DataFrame, since: date = REPORT_START) -> DataFrame:
    """Compute billed and collected amounts and the revenue gap by service month and LOB."""
    report = (
        claims.where(F.col("service_month") >= since)
        .groupBy("lob", "service_month")
        .agg(
            F.count("*").alias("total_claims"),
            total("billed_amount").alias("total_billed"),
            total("paid_amount").alias("total_collected"),
            F.round(F.sum("billed_amount") - F.sum("paid_amount")).alias("revenue_gap"),
            collection_rate_pct().alias("collection_rate_pct"),
        )
    )
    return decimals_to_doubles(report).orderBy("service_month", "lob")


def month_end_summary(claims: DataFrame, month: date) -> DataFrame:
    """Aggregate claim volume, amounts and denial rate by LOB for the given service month."""
    report = (
        claims.where(F.col("service_month") == month)
        .groupBy("service_month", "lob")
        .agg(*_month_end_aggregates())
    )
    return decimals_to_doubles(report).orderBy("lob")


def landed_month_summary(claims: DataFrame, month: date) -> DataFrame:
    """Return the `month_end_summary` metrics plus a count of claims ingested from landed files.

    Groups from other months are also included if they contain any landed claims.
    """
    report = (
        claims.groupBy("service_month", "lob")
        .agg(*_month_end_aggregates(), F.count("file_name").alias("landed_claims"))
        .where((F.col("service_month") == month) | (F.col("landed_claims") > 0))
    )
    return decimals_to_doubles(report).orderBy("service_month", "lob")


def top_members(claims: DataFrame, members: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` members by billed amount, with state, plan and LOB from an inner join to `members`."""
    member_totals = claims.groupBy("member_id").agg(
        F.count("*").alias("total_claims"),
        F.sum("billed_amount").alias("total_billed"),
        F.sum("paid_amount").alias("total_paid"),
        (F.sum("billed_amount") - F.sum("paid_amount")).alias("total_outstanding"),
    )
    report = members.select("member_id", "state", "plan_type", "lob").join(
        member_totals, "member_id"
    )
    return decimals_to_doubles(
        report.orderBy(F.desc("total_billed"), "member_id").limit(count)
    )


def submission_lag(claims: DataFrame, limit_days: int = 30) -> DataFrame:
    """Summarize days from service to submission for paid claims, by claim type.

    A mean above `limit_days` is flagged as a timely filing risk.
    """
    mean_exceeds_limit = (
        F.sum("days_to_submit") > F.count("days_to_submit") * limit_days
    )
    report = (
        claims.where(has_status(PAID))
        .groupBy("claim_type")
        .agg(
            F.count("*").alias("claim_count"),
            mean("days_to_submit", 1).alias("avg_days_to_submit"),
            F.min("days_to_submit").alias("min_days"),
            F.max("days_to_submit").alias("max_days"),
            F.when(mean_exceeds_limit, "risk")
            .otherwise("ok")
            .alias("timely_filing_status"),
        )
    )
    return decimals_to_doubles(report).orderBy(
        F.desc("avg_days_to_submit"), "claim_type"
    )


def ytd_collections(claims: DataFrame, since: date = REPORT_START) -> DataFrame:
    """Compute monthly and year-to-date billed and collected amounts for paid claims, by LOB.

    Running totals sum the rounded monthly amounts so they reconcile with the reported values.
    """
    ytd_window = Window.partitionBy("lob", F.year("service_month")).orderBy(
        "service_month"
    )
    report = (
        claims.where(has_status(PAID) & (F.col("service_month") >= since))
        .groupBy("service_month", "lob")
        .agg(
            total("paid_amount").alias("monthly_collected"),
            total("billed_amount").alias("monthly_billed"),
        )
        .withColumn("ytd_collected", F.sum("monthly_collected").over(ytd_window))
        .withColumn("ytd_billed", F.sum("monthly_billed").over(ytd_window))
    )
    return decimals_to_doubles(report).orderBy("service_month", "lob")


def collection_rate_mom(
    claims: DataFrame, lob: str = "MA", year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the month-over-month change in collection rate for one LOB, skipping months with no claims."""
    prev_rate = F.col("prev_month_rate")
    change = F.col("mom_change_ppts")
    direction = F.when(prev_rate.isNull(), "first").otherwise(
        label_by_threshold(change, 0, "improved", "worsened", "flat")
    )
    year_window = Window.partitionBy(F.year("service_month")).orderBy("service_month")
    report = (
        _monthly_collection_rates(claims, lob, year, year)
        .withColumn("prev_month_rate", F.lag("collection_rate_pct").over(year_window))
        .withColumn("mom_change_ppts", F.col("collection_rate_pct") - prev_rate)
        .withColumn("direction", direction)
    )
    return decimals_to_doubles(report).orderBy("service_month")


def collection_rate_yoy(
    claims: DataFrame, lob: str = "MA", year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the year-over-year change in monthly collection rate for one LOB."""
    calendar_month_window = Window.partitionBy(F.month("service_month")).orderBy(
        "service_month"
    )
    report = (
        _monthly_collection_rates(claims, lob, year - 1, year)
        .withColumn(
            "prior_year_rate", F.lag("collection_rate_pct").over(calendar_month_window)
        )
        .withColumn(
            "yoy_change_ppts", F.col("collection_rate_pct") - F.col("prior_year_rate")
        )
        .where(in_years("service_month", year))
    )
    return decimals_to_doubles(report).orderBy("service_month")


def late_claim_restatement(
    claims: DataFrame, incoming_claims: DataFrame, open_month: date
) -> DataFrame:
    """Compute how merging `incoming_claims` would restate the already reported months before `open_month`."""
    columns = ["service_month", "lob", "claim_status", "billed_amount", "paid_amount"]
    weight = F.col("weight")
    claims_before = F.count_if(weight == 0)
    denied_before = F.count_if((weight == 0) & has_status(DENIED))
    counts_changed = F.expr(
        "claims_after != claims_before OR denied_after != denied_before"
    )
    amounts_changed = F.expr("billed_change != 0 OR paid_change != 0")
    return (
        claim_deltas(claims, incoming_claims, columns)
        .where(F.col("service_month") < open_month)
        .groupBy("service_month", "lob")
        .agg(
            claims_before.alias("claims_before"),
            (claims_before + F.sum(weight)).alias("claims_after"),
            denied_before.alias("denied_before"),
            (
                denied_before + F.sum(F.when(has_status(DENIED), weight).otherwise(0))
            ).alias("denied_after"),
            F.sum(weight * F.zeroifnull("billed_amount"))
            .cast(MONEY)
            .alias("billed_change"),
            F.sum(weight * F.zeroifnull("paid_amount"))
            .cast(MONEY)
            .alias("paid_change"),
        )
        .where(counts_changed | amounts_changed)
        .orderBy("service_month", "lob")
    )


def submission_triangle(claims: DataFrame) -> DataFrame:
    """Build a submission lag triangle with the cumulative share billed by service month and lag in months.

    The lag distribution of older months indicates how incomplete recent months are. A claim submitted before
    its service date is assigned a lag of zero.
    """
    lag_months = F.months_between(
        F.trunc("submit_date_dt", "month"), "service_month"
    ).cast("int")
    month_window = Window.partitionBy("service_month")
    cumulative_billed = F.sum("billed").over(month_window.orderBy("months_later"))
    report = (
        claims.where(F.col("days_to_submit").isNotNull())
        .groupBy(
            "service_month", F.greatest(lag_months, F.lit(0)).alias("months_later")
        )
        .agg(F.count("*").alias("claim_count"), F.sum("billed_amount").alias("billed"))
        .withColumn(
            "cumulative_billed_pct",
            percent(cumulative_billed, F.sum("billed").over(month_window)),
        )
    )
    return decimals_to_doubles(report).orderBy("service_month", "months_later")


def contract_underpayments(claims: DataFrame) -> DataFrame:
    """Summarize contract underpayments by service month and LOB.

    A paid claim is underpaid if its paid amount plus member liability is less than the allowed amount.
    """
    shortfall = (
        F.col("allowed_amount")
        - F.col("paid_amount")
        - F.zeroifnull("member_liability")
    )
    underpaid_amount = F.sum(F.greatest(shortfall, F.lit(0)))
    report = (
        claims.where(has_status(PAID) & shortfall.isNotNull())
        .groupBy("service_month", "lob")
        .agg(
            F.count("*").alias("paid_claims"),
            F.count_if(shortfall > 0).alias("underpaid_claims"),
            underpaid_amount.alias("underpaid_amount"),
            percent(underpaid_amount, F.sum("allowed_amount")).alias(
                "underpaid_pct_of_allowed"
            ),
        )
    )
    return decimals_to_doubles(report).orderBy("service_month", "lob")


def _monthly_collection_rates(
    claims: DataFrame, lob: str, first_year: int, last_year: int
) -> DataFrame:
    return (
        claims.where(
            (F.col("lob") == lob) & in_years("service_month", first_year, last_year)
        )
        .groupBy("service_month")
        .agg(
            F.count("*").alias("total_claims"),
            collection_rate_pct(4).alias("collection_rate_pct"),
        )
    )


def _month_end_aggregates() -> list[Column]:
    return [
        F.count("*").alias("total_claims"),
        count_status(PAID).alias("paid_claims"),
        count_status(DENIED).alias("denied_claims"),
        total("billed_amount").alias("total_billed"),
        total("paid_amount").alias("total_collected"),
        denial_rate_pct().alias("denial_rate_pct"),
    ]
