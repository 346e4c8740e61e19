"""Reports on denial reasons, denial rate trends, and appeal and resubmission outcomes."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimbook.functions.claims import (
    DENIED,
    PAID,
    PENDING,
    denial_rate_pct,
    has_status,
)
from claimbook.functions.dates import in_years
from claimbook.functions.exact import decimals_to_doubles, mean, percent, ratio, total
from claimbook.functions.series import label_by_threshold, moving_mean, trailing_window
from claimbook.operators.chains import resolve_chains
from claimbook.operators.joins import lookup_join
from claimbook.periods import REPORT_START, REPORT_YEAR

DENIAL_REASON_COLUMNS = ("denial_category", "carc_code", "denial_description")


def denial_totals(denials: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Aggregate counts, amounts and appeal outcomes per group. The win rate denominator includes pending appeals."""
    appeal_count = F.count_if("is_appealed")
    report = denials.groupBy(*group_columns).agg(
        F.count("*").alias("denial_count"),
        total("denial_amount").alias("total_denied_amount"),
        mean("denial_amount", 2).alias("avg_denial_amount"),
        appeal_count.alias("appealed_count"),
        percent(appeal_count, F.count("*")).alias("appeal_rate_pct"),
        percent(F.count_if(F.col("appeal_outcome") == "approved"), appeal_count).alias(
            "appeal_win_rate_pct"
        ),
    )
    return decimals_to_doubles(report)


def denial_category_summary(denials: DataFrame) -> DataFrame:
    """Aggregate counts, amounts, appeal rate and appeal win rate by denial category, most frequent first."""
    return denial_totals(denials, DENIAL_REASON_COLUMNS).orderBy(
        F.desc("denial_count"), "denial_category"
    )


def denial_heatmap(denials: DataFrame) -> DataFrame:
    """Aggregate counts and amounts by state and denial category, most frequent first within each state."""
    return (
        denial_totals(denials, ["state", "denial_category"])
        .drop("appealed_count", "appeal_rate_pct", "appeal_win_rate_pct")
        .orderBy("state", F.desc("denial_count"), "denial_category")
    )


def appeal_opportunity(denials: DataFrame) -> DataFrame:
    """Compute each category's unappealed denial amount and the expected recovery at its appeal win rate.

    The win rate uses only decided appeals, so a backlog of pending appeals does not bias it downward.
    """
    is_appealed = F.col("is_appealed")
    outcome = F.col("appeal_outcome")
    approved_count = F.count_if(is_appealed & (outcome == "approved"))
    decided_count = F.count_if(is_appealed & outcome.isin("approved", "denied"))
    unappealed_amount = F.zeroifnull(
        F.sum(F.when(~is_appealed, F.col("denial_amount")))
    )
    report = denials.groupBy("denial_category", "recommended_action").agg(
        F.count_if(~is_appealed).alias("unappealed_count"),
        unappealed_amount.alias("unappealed_amount"),
        percent(approved_count, decided_count).alias("decided_win_rate_pct"),
        ratio(unappealed_amount * approved_count, decided_count, 0).alias(
            "expected_recovery"
        ),
    )
    return decimals_to_doubles(report).orderBy(
        F.desc("expected_recovery"), "denial_category"
    )


def top_denial_category(claims: DataFrame) -> DataFrame:
    """Return the most common category among each line of business's denied claims, including ties."""
    rank_window = Window.partitionBy("lob").orderBy(F.desc("denial_count"))
    return (
        claims.where(has_status(DENIED))
        .groupBy("lob", F.col("denial_category").alias("top_denial_category"))
        .agg(F.count("*").alias("denial_count"))
        .withColumn("rank", F.rank().over(rank_window))
        .where(F.col("rank") == 1)
        .drop("rank")
        .orderBy(F.desc("denial_count"), "lob", "top_denial_category")
    )


def denial_rate_mom(claims: DataFrame, since: date = REPORT_START) -> DataFrame:
    """Compare denial rates, in percent, month over month by line of business. The first month is labeled "flat"."""
    report = (
        _monthly_denial_rates(claims.where(F.col("service_month") >= since))
        .withColumnsRenamed(
            {"denial_rate_pct": "denial_rate", "mom_change_ppts": "mom_change"}
        )
        .withColumn(
            "trend",
            label_by_threshold(F.col("mom_change"), 0, "worse", "better", "flat"),
        )
    )
    return decimals_to_doubles(report).orderBy("service_month", "lob")


def denial_trend(
    claims: DataFrame, year: int = REPORT_YEAR, threshold: Decimal = Decimal(1)
) -> DataFrame:
    """Return a year's monthly denial rates, flagging those over `threshold` points from the 3-month rolling mean."""
    change = F.col("mom_change_ppts")
    deviation = F.col("deviation_from_rolling_avg")
    direction = F.when(change.isNull(), "first").otherwise(
        label_by_threshold(change, 0, "worse", "better", "flat")
    )
    report = (
        _monthly_denial_rates(claims.where(in_years("service_month", year)))
        .withColumn("mom_direction", direction)
        .withColumn(
            "rolling_3m_avg",
            moving_mean("denial_rate_pct", trailing_window(_lob_month_window(), 3), 4),
        )
        .withColumn(
            "deviation_from_rolling_avg",
            F.col("denial_rate_pct") - F.col("rolling_3m_avg"),
        )
        .withColumn(
            "trend_alert",
            label_by_threshold(
                deviation, threshold, "spike", "improvement", "within_trend"
            ),
        )
    )
    return decimals_to_doubles(report).orderBy("lob", "service_month")


def denial_spikes(
    claims: DataFrame, year: int = REPORT_YEAR, threshold: Decimal = Decimal(1)
) -> DataFrame:
    """Filter `denial_trend` to spikes, largest first, for root cause analysis."""
    return (
        denial_trend(claims, year, threshold)
        .where(F.col("trend_alert") == "spike")
        .drop("prev_month_rate", "mom_change_ppts", "mom_direction", "trend_alert")
        .orderBy(F.desc("deviation_from_rolling_avg"), "lob", "service_month")
    )


def resubmission_chains(latest_notices: DataFrame, claims: DataFrame) -> DataFrame:
    """Resolve each denied claim's resubmission chain to its final claim, resubmission count and outcome."""
    chains = resolve_chains(latest_notices, "claim_id", "resubmitted_claim_id")
    status = F.col("claim_status")
    outcomes = claims.select(
        F.col("claim_id").alias("last"),
        F.when(status.isin(PAID, DENIED, PENDING), F.lower(status))
        .otherwise("other")
        .alias("ending"),
        "paid_amount",
    )
    return lookup_join(chains, outcomes, ["last"]).select(
        "claim_id",
        F.col("last").alias("final_claim_id"),
        F.col("steps").cast("int").alias("resubmissions"),
        F.when(F.col("last").isNull(), "loop")
        .otherwise(F.coalesce("ending", F.lit("missing")))
        .alias("outcome"),
        F.col("paid_amount").alias("final_paid_amount"),
    )


def _lob_month_window() -> WindowSpec:
    return Window.partitionBy("lob").orderBy("service_month")


def _monthly_denial_rates(claims: DataFrame) -> DataFrame:
    return (
        claims.groupBy("service_month", "lob")
        .agg(
            F.count("*").alias("total_claims"),
            denial_rate_pct(4).alias("denial_rate_pct"),
        )
        .withColumn(
            "prev_month_rate", F.lag("denial_rate_pct").over(_lob_month_window())
        )
        .withColumn(
            "mom_change_ppts", F.col("denial_rate_pct") - F.col("prev_month_rate")
        )
    )
