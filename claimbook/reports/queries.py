"""Entry points that run each report with its default thresholds on the data at `location`.

The location is a loaded schema or a directory of raw extracts. For custom thresholds, call the report directly.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.functions.filters import Selection, between, one_of
from claimbook.layers import gold, silver
from claimbook.layers.access import Layers
from claimbook.operators.joins import filter_new_rows
from claimbook.periods import (
    AS_OF,
    LAST_CLOSED_MONTH,
    REPORT_START,
    REPORT_YEAR,
    month_start,
)
from claimbook.reports import (
    budget,
    dashboard,
    denials,
    estimates,
    kpis,
    payments,
    providers,
    receivables,
    revenue,
    scorecards,
)
from claimbook.scratch import stage_as_parquet
from claimbook.sources.remittance import get_deduplicated_payments

# The dashboard's saved view: prior-authorization denials for government lines of business, July to December.
SAVED_VIEW = {
    "lob": one_of("MA", "MCD"),
    "denial_category": one_of("prior_auth"),
    "service_month": between(date(REPORT_YEAR, 7, 1), date(REPORT_YEAR, 12, 1)),
}


def claim_member_detail(
    spark: SparkSession, location: str, preview: int | None = None
) -> DataFrame:
    """Return raw claim records with member names, optionally limited to `preview` arbitrary rows."""
    layers = Layers(spark, location)
    detail = revenue.claim_member_detail(layers.records, layers.members)
    return detail if preview is None else detail.limit(preview)


def claims_by_status(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate claim counts and billed and paid amounts by status."""
    return revenue.claims_by_status(Layers(spark, location).claims)


def overall_rates(spark: SparkSession, location: str) -> DataFrame:
    """Compute the denial and collection rates across all claims."""
    return revenue.overall_rates(Layers(spark, location).claims)


def monthly_volume(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate claim counts, amounts and denial rate by service month."""
    return revenue.monthly_volume(Layers(spark, location).claims)


def lob_summary(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate claim counts, amounts, and denial and collection rates by line of business."""
    return revenue.lob_summary(Layers(spark, location).claims)


def state_financials(spark: SparkSession, location: str) -> DataFrame:
    """Break down each state's billed amount into paid, member responsibility and uncollected amounts."""
    return revenue.state_financials(Layers(spark, location).claims)


def monthly_revenue_by_lob(
    spark: SparkSession, location: str, since: date = REPORT_START
) -> DataFrame:
    """Compare billed and collected amounts by month and line of business."""
    return revenue.monthly_revenue_by_lob(Layers(spark, location).claims, since)


def month_end_summary(
    spark: SparkSession, location: str, month: date = LAST_CLOSED_MONTH
) -> DataFrame:
    """Summarize a month's claim counts, amounts and denial rate by line of business without closing the period."""
    return revenue.month_end_summary(Layers(spark, location).claims, month_start(month))


def top_members(spark: SparkSession, location: str) -> DataFrame:
    """Return the top ten members by billed amount."""
    layers = Layers(spark, location)
    return revenue.top_members(layers.claims, layers.members)


def submission_lag(spark: SparkSession, location: str) -> DataFrame:
    """Summarize days from service to submission by claim type, flagging timely filing risk."""
    return revenue.submission_lag(Layers(spark, location).claims)


def ytd_collections(
    spark: SparkSession, location: str, since: date = REPORT_START
) -> DataFrame:
    """Compute year-to-date collected and billed amounts for paid claims by line of business."""
    return revenue.ytd_collections(Layers(spark, location).claims, since)


def collection_rate_mom(
    spark: SparkSession, location: str, lob: str = "MA", year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the month-over-month change in collection rate for one line of business."""
    return revenue.collection_rate_mom(Layers(spark, location).claims, lob, year)


def collection_rate_yoy(
    spark: SparkSession, location: str, lob: str = "MA", year: int = REPORT_YEAR
) -> DataFrame:
    """Compare monthly collection rates year over year."""
    return revenue.collection_rate_yoy(Layers(spark, location).claims, lob, year)


def late_claim_restatement(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return previously reported months restated by late-arriving claims and corrections in the pending batch."""
    layers = Layers(spark, location)
    new_records = filter_new_rows(
        layers.raw("claim_batch"), layers.records, "record_seq"
    )
    incoming_claims = stage_as_parquet(
        silver.with_claim_dates(silver.current_claims(new_records))
    )
    return revenue.late_claim_restatement(
        layers.claims, incoming_claims, month_start(as_of, -1)
    )


def days_to_payment(spark: SparkSession, location: str) -> DataFrame:
    """Summarize days to payment for paid claims by claim type, using remittance payment dates."""
    layers = Layers(spark, location)
    return payments.days_to_payment(
        get_deduplicated_payments(layers.raw("remittance_files")), layers.claims
    )


def submission_triangle(spark: SparkSession, location: str) -> DataFrame:
    """Build the claim submission lag triangle by service month."""
    return revenue.submission_triangle(Layers(spark, location).claims)


def contract_underpayments(spark: SparkSession, location: str) -> DataFrame:
    """Summarize claims paid below the contractual allowed amount by month and line of business."""
    return revenue.contract_underpayments(Layers(spark, location).claims)


def denial_category_summary(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate counts, amounts and appeal outcomes by denial category."""
    return denials.denial_category_summary(Layers(spark, location).coded_denials)


def denial_heatmap(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate denials by state and category."""
    return denials.denial_heatmap(Layers(spark, location).denials)


def appeal_opportunity(spark: SparkSession, location: str) -> DataFrame:
    """Rank denial categories by expected recovery from additional appeals."""
    return denials.appeal_opportunity(Layers(spark, location).coded_denials)


def top_denial_category(spark: SparkSession, location: str) -> DataFrame:
    """Return the most common denial category in each line of business."""
    return denials.top_denial_category(Layers(spark, location).claims)


def denial_rate_mom(
    spark: SparkSession, location: str, since: date = REPORT_START
) -> DataFrame:
    """Compute the month-over-month change in denial rate by line of business."""
    return denials.denial_rate_mom(Layers(spark, location).claims, since)


def denial_trend(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare monthly denial rates to their three-month rolling mean, flagging spikes and improvements."""
    return denials.denial_trend(Layers(spark, location).claims, year)


def denial_spikes(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return months whose denial rate spiked above its rolling mean."""
    return denials.denial_spikes(Layers(spark, location).claims, year)


def resubmission_chains(spark: SparkSession, location: str) -> DataFrame:
    """Resolve each denied claim's resubmission chain to determine whether it was eventually paid."""
    layers = Layers(spark, location)
    notices = layers.raw("claim_denials")
    claim_ids = notices.select(
        F.explode(F.array("claim_id", "resubmitted_claim_id")).alias("claim_id")
    )
    return denials.resubmission_chains(
        silver.latest_notices(notices), layers.claims_covering(claim_ids)
    )


def top_providers(spark: SparkSession, location: str) -> DataFrame:
    """Return the top ten providers by billed amount."""
    layers = Layers(spark, location)
    return providers.top_providers(layers.claims, layers.providers)


def specialty_rates(spark: SparkSession, location: str) -> DataFrame:
    """Compute denial and collection rates by provider specialty."""
    layers = Layers(spark, location)
    return providers.specialty_rates(layers.claims, layers.providers)


def network_mix(spark: SparkSession, location: str) -> DataFrame:
    """Compute provider counts and in-network share by specialty."""
    return providers.network_mix(Layers(spark, location).providers)


def out_of_network_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Compute each state's share of claims from out-of-network providers."""
    layers = Layers(spark, location)
    return providers.out_of_network_by_state(layers.claims, layers.providers)


def provider_write_off_rate(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the twenty providers with the highest share of recent claims denied and never appealed."""
    layers = Layers(spark, location)
    return providers.provider_write_off_rate(
        layers.claims, layers.providers, layers.denials, as_of
    )


def network_status_at_service(spark: SparkSession, location: str) -> DataFrame:
    """Audit each claim against the provider roster effective on its service date."""
    layers = Layers(spark, location)
    return providers.network_status_at_service(
        layers.claims, layers.raw("provider_rosters"), layers.providers
    )


def provider_rank_in_state(spark: SparkSession, location: str) -> DataFrame:
    """Return the three providers with the highest denial rates in each state."""
    layers = Layers(spark, location)
    return scorecards.provider_rank_in_state(layers.claims, layers.providers)


def provider_peer_deviation(spark: SparkSession, location: str) -> DataFrame:
    """Compare each provider's denial rate to peers in the same state and specialty."""
    layers = Layers(spark, location)
    return scorecards.provider_peer_deviation(layers.claims, layers.providers)


def provider_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Return each specialty's top providers, scored on denials, collections and volume."""
    layers = Layers(spark, location)
    return scorecards.provider_scorecard(layers.claims, layers.providers)


def provider_performance_tiers(spark: SparkSession, location: str) -> DataFrame:
    """Return scorecards for every provider meeting the minimum claim count, across all four performance tiers."""
    layers = Layers(spark, location)
    return scorecards.provider_scorecard(
        layers.claims, layers.providers, max_position=Decimal(1)
    )


def top_out_of_network_providers(spark: SparkSession, location: str) -> DataFrame:
    """Return top-scoring providers that are out of network."""
    layers = Layers(spark, location)
    return scorecards.top_out_of_network_providers(layers.claims, layers.providers)


def provider_scorecard_yoy(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare each provider's composite score year over year."""
    layers = Layers(spark, location)
    return scorecards.provider_scorecard_yoy(layers.claims, layers.providers, year)


def ar_claim_denial_detail(
    spark: SparkSession, location: str, preview: int | None = None
) -> DataFrame:
    """Return open balances with their claim and any denial, optionally limited to `preview` arbitrary rows."""
    layers = Layers(spark, location)
    detail = receivables.ar_claim_denial_detail(
        layers.balances, layers.claims_of_balances, layers.coded_denials
    )
    return detail if preview is None else detail.limit(preview)


def ar_audit_trail(spark: SparkSession, location: str) -> DataFrame:
    """Return each open balance's lineage: every bronze record for its claim, with its role and load time."""
    layers = Layers(spark, location)
    return receivables.ar_audit_trail(layers.balances, layers.records)


def ar_bucket_share(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate receivables by aging bucket, with each line of business's share of the bucket."""
    return receivables.ar_bucket_share(Layers(spark, location).balances)


def ar_at_risk_exposure(spark: SparkSession, location: str) -> DataFrame:
    """Identify material exposures from aged balances that are unlikely to be recovered."""
    layers = Layers(spark, location)
    return receivables.ar_at_risk_exposure(layers.balances, layers.providers)


def ar_critical_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Summarize doubtful and critical balances by state to prioritize collections."""
    layers = Layers(spark, location)
    return receivables.ar_critical_by_state(
        layers.balances, layers.claims_of_balances, layers.providers
    )


def ar_high_risk_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Count large, aged balances with low recovery scores by state."""
    return receivables.ar_high_risk_by_state(Layers(spark, location).balances)


def ar_at_risk_by_provider(spark: SparkSession, location: str) -> DataFrame:
    """Return the top ten providers by total at-risk balance."""
    layers = Layers(spark, location)
    return receivables.ar_at_risk_by_provider(layers.balances, layers.providers)


def ar_recovery_waterfall(spark: SparkSession, location: str) -> DataFrame:
    """Compute expected collections and write-offs by aging bucket, with running totals from newest to oldest."""
    return receivables.ar_recovery_waterfall(Layers(spark, location).balances)


def ar_writeoff_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Return lines of business whose expected write-off is concentrated in the oldest aging bucket."""
    return receivables.ar_writeoff_concentration(Layers(spark, location).balances)


def ar_neglected_balances(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize recoverable balances with no follow-up activity for thirty days."""
    return receivables.ar_neglected_balances(Layers(spark, location).balances, as_of)


def ar_follow_up_worklist(spark: SparkSession, location: str) -> DataFrame:
    """Rank each state's open balances by expected recovery, with a running total."""
    return receivables.ar_follow_up_worklist(Layers(spark, location).balances)


def budget_variance_status(spark: SparkSession, location: str) -> DataFrame:
    """Classify each department's monthly spend as over budget, under budget or on track, largest variances first."""
    return budget.budget_variance_status(Layers(spark, location).budget)


def budget_ytd(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute year-to-date budget, actuals and variance by department."""
    return budget.budget_ytd(Layers(spark, location).budget, year)


def budget_chronic_overspend(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return departments that were more than five percent over budget in three or more months."""
    return budget.budget_chronic_overspend(Layers(spark, location).budget, year)


def budget_variance_drivers(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the top five cost centers by overspend in each department."""
    layers = Layers(spark, location)
    entries = gold.ledger_entries(
        layers.raw("budget_lines"), layers.raw("expense_postings"), "cost_center_id"
    )
    return budget.budget_variance_drivers(entries, year)


def kpi_rolling(spark: SparkSession, location: str) -> DataFrame:
    """Return daily denial and collection rates with their seven-day rolling means."""
    return kpis.kpi_rolling(Layers(spark, location).kpi_daily)


def kpi_monthly_status(spark: SparkSession, location: str) -> DataFrame:
    """Classify each month by whether its rolling collection rate fell below the alert threshold."""
    return kpis.kpi_monthly_status(Layers(spark, location).daily_rates)


def kpi_breach_months(spark: SparkSession, location: str) -> DataFrame:
    """Return months whose mean rolling collection rate fell below the alert threshold."""
    return kpis.kpi_breach_months(Layers(spark, location).daily_rates)


def approx_members_served(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct members and providers by line of business and month, by line of business, and overall."""
    return estimates.approx_members_served(Layers(spark, location).records)


def approx_claim_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate percentiles of billed amount and submission lag by claim type."""
    return estimates.approx_claim_percentiles(Layers(spark, location).claims)


def ds_claims_trend(
    spark: SparkSession, location: str, since: date = REPORT_START
) -> DataFrame:
    """Dashboard dataset: monthly claim counts, amounts, and denial and collection rates by line of business."""
    return dashboard.claims_trend(Layers(spark, location).claims, since)


def ds_ar_aging(spark: SparkSession, location: str) -> DataFrame:
    """Dashboard dataset: open balances by line of business and aging bucket."""
    return dashboard.ar_aging(Layers(spark, location).balances)


def ds_budget_variance(
    spark: SparkSession, location: str, year: int | None = REPORT_YEAR
) -> DataFrame:
    """Dashboard dataset: monthly budget vs. actuals by department; all years if `year` is None."""
    return dashboard.budget_variance(Layers(spark, location).budget, year)


def ds_denial_breakdown(spark: SparkSession, location: str) -> DataFrame:
    """Dashboard dataset: denials and appeal outcomes by reason, line of business and state."""
    return dashboard.denial_breakdown(Layers(spark, location).coded_denials)


def ds_kpi_trend(spark: SparkSession, location: str) -> DataFrame:
    """Dashboard dataset: daily KPIs with rolling means, classified by the target and alert thresholds."""
    return dashboard.kpi_trend(Layers(spark, location).kpi_daily)


def ds_cross_filter(
    spark: SparkSession, location: str, where: Selection = SAVED_VIEW
) -> DataFrame:
    """Filter all dashboard datasets by date range and selected values, and return a summary of each.

    The filtered datasets are registered as session temp views, such as `ds_claims_trend_filtered`.
    """
    datasets = dashboard.datasets(Layers(spark, location))
    for name, filtered in dashboard.apply_cross_filter(datasets, where).items():
        filtered.createOrReplaceTempView(f"{name}_filtered")
    return dashboard.summarize_cross_filter(datasets, where)
