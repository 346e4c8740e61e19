"""Tests for report sort order and for report results on small, hand-verifiable inputs."""

from datetime import date
from decimal import Decimal
from functools import partial

from claimbook.catalog import ENTRY_POINTS
from claimbook.concurrency import run_concurrently
from claimbook.functions.filters import between, one_of
from claimbook.functions.receivables import BUCKETS
from claimbook.layers import gold, silver
from claimbook.reports import (
    budget,
    dashboard,
    denials,
    kpis,
    providers,
    queries,
    receivables,
    revenue,
    scorecards,
)
from tests.support import (
    claims_frame,
    make_dataframe,
    record,
    records,
    collect_tuples,
    values,
)

BUCKET_ORDER = {bucket: index for index, bucket in enumerate(BUCKETS)}

# The columns that each report is sorted by; a leading minus means descending.
SORT_ORDERS = {
    "claims_by_status": "-claim_count",
    "monthly_revenue_by_lob": "service_month lob",
    "top_members": "-total_billed member_id",
    "submission_lag": "-avg_days_to_submit",
    "denial_heatmap": "state -denial_count",
    "denial_trend": "lob service_month",
    "denial_spikes": "-deviation_from_rolling_avg",
    "top_providers": "-total_billed provider_id",
    "provider_rank_in_state": "state denial_rank_in_state",
    "provider_performance_tiers": "specialty composite_score",
    "provider_write_off_rate": "-write_off_rate_pct provider_id",
    "ar_bucket_share": "aging_bucket lob",
    "ar_recovery_waterfall": "lob aging_bucket",
    "budget_chronic_overspend": "-months_over_budget -avg_variance_pct",
    "mv_aging_recovery": "aging_bucket lob",
    "ds_budget_variance": "department period",
    "ds_kpi_trend": "kpi_date",
    "ar_at_risk_by_provider": "-at_risk_balance",
    "ar_at_risk_exposure": "-total_at_risk_balance",
    "ar_critical_by_state": "-critical_balance",
    "collection_rate_mom": "service_month",
    "collection_rate_yoy": "service_month",
    "days_to_payment": "-avg_days_to_payment",
    "denial_category_summary": "-denial_count",
    "denial_rate_mom": "service_month lob",
    "ds_ar_aging": "bucket_sort lob",
    "ds_claims_trend": "service_month lob",
    "ds_denial_breakdown": "-denial_count",
    "kpi_breach_months": "month",
    "kpi_monthly_status": "month",
    "lob_summary": "-total_billed",
    "month_end_close": "lob",
    "monthly_volume": "service_month",
    "mv_appeals": "-balance_at_risk",
    "mv_monthly_trend": "service_month",
    "mv_recovery_by_state": "-net_recoverable_amount",
    "mv_sql": "-denial_rate",
    "mv_state_lob_year": "-total_ar_balance",
    "network_mix": "-provider_count",
    "out_of_network_by_state": "-oon_pct",
    "provider_peer_deviation": "-deviation_from_peer_avg",
    "provider_scorecard": "specialty composite_score",
    "specialty_rates": "-denial_rate_pct",
    "state_financials": "-total_billed",
    "top_denial_category": "-denial_count",
    "ytd_collections": "service_month lob",
}


def providers_frame(spark, *provider_ids):
    rows = [
        {"provider_id": provider_id, "specialty": "Imaging", "is_network": False}
        for provider_id in provider_ids
    ]
    return make_dataframe(spark, "bronze_providers", rows)


def test_reports_have_expected_sort_order(spark, awkward_data, sample_data):
    def collect_sort_keys(name, order, location):
        rows = ENTRY_POINTS[name](spark, location).collect()
        keys = [[row[column.lstrip("-")] for column in order.split()] for row in rows]
        return [
            [BUCKET_ORDER.get(value, value) for value in key]
            for key in keys
            if None not in key
        ]

    def assert_sorted(name, order):
        keys = collect_sort_keys(name, order, awkward_data)
        if len(keys) < 2:
            keys = collect_sort_keys(name, order, sample_data)
        expected = keys
        for index, column in reversed(list(enumerate(order.split()))):
            expected = sorted(
                expected, key=lambda key: key[index], reverse=column.startswith("-")
            )
        assert len(keys) > 1 and keys == expected, name

    run_concurrently(
        spark,
        [partial(assert_sorted, name, order) for name, order in SORT_ORDERS.items()],
    )
    variances = values(queries.budget_ytd(spark, awkward_data), "ytd_variance_pct")
    variances = [variance for variance in variances if variance is not None]
    assert len(variances) > 1 and variances == sorted(variances, key=abs, reverse=True)


def test_denial_and_collection_rates_include_pending_claims(spark):
    outcomes = [("PAID", 80), ("PAID", 70), ("DENIED", 0), ("PENDING", None)]
    claims_df = claims_frame(
        spark,
        [record(claim_status=status, paid_amount=paid) for status, paid in outcomes],
    )
    assert collect_tuples(revenue.overall_rates(claims_df)) == [
        (4, 1, 2, 1, 25.0, 37.5)
    ]


def test_denial_trend_resets_each_year_and_skips_missing_months(spark):
    denials_by_month = {
        "2023-12": 9,
        "2024-01": 1,
        "2024-02": 2,
        "2024-05": 3,
        "2024-06": 1,
    }
    rows = [
        row
        for month, denied in denials_by_month.items()
        for row in records(10, denied, service_date=f"{month}-09")
    ]
    trend_df = denials.denial_trend(claims_frame(spark, rows))
    assert collect_tuples(
        trend_df, "prev_month_rate", "mom_direction", "rolling_3m_avg", "trend_alert"
    ) == [
        (None, "first", 10.0, "within_trend"),
        (10.0, "worse", 15.0, "spike"),
        (20.0, "worse", 20.0, "spike"),
        (30.0, "better", 20.0, "improvement"),
    ]


def test_tied_denial_categories_are_all_returned(spark):
    counts = {"a": 5, None: 5, "c": 3}
    rows = [
        row
        for category, count in counts.items()
        for row in records(count, count, denial_category=category)
    ]
    assert collect_tuples(denials.top_denial_category(claims_frame(spark, rows))) == [
        ("MA", None, 5),
        ("MA", "a", 5),
    ]


def test_only_best_of_four_providers_is_in_top_scorecard_tier(spark):
    rows = [
        row
        for rank in range(4)
        for row in records(
            25 - rank, rank, provider_id=f"P{rank}", paid_amount=90 - rank
        )
    ]
    claims_df = claims_frame(spark, rows)
    providers_df = providers_frame(spark, "P0", "P1", "P2", "P3")
    scorecard_df = scorecards.provider_scorecard(
        claims_df, providers_df, max_position=Decimal(1)
    )
    assert collect_tuples(scorecard_df, "composite_score", "performance_tier") == [
        (1.0, 1),
        (2.0, 2),
        (3.0, 3),
        (4.0, 4),
    ]
    top_providers_df = scorecards.top_out_of_network_providers(claims_df, providers_df)
    assert collect_tuples(top_providers_df, "provider_id", "denial_vs_specialty") == [
        ("P0", "-6.63 ppts")
    ]


def test_yoy_scorecard_returns_one_row_per_provider(spark):
    provider_years = [("both", 2024), ("both", 2025), ("gone", 2024), ("joined", 2025)]
    rows = [
        row
        for provider_id, year in provider_years
        for row in records(20, provider_id=provider_id, service_date=f"{year}-03-01")
    ]
    report_df = scorecards.provider_scorecard_yoy(
        claims_frame(spark, rows), providers_frame(spark, *dict(provider_years))
    )
    assert collect_tuples(report_df, "provider_id", "yoy_trend") == [
        ("both", "flat"),
        ("gone", "no_data"),
        ("joined", "new"),
    ]


def test_denied_claim_without_notice_is_not_written_off(spark):
    rows = [
        record(claim_id, claim_status="DENIED")
        for claim_id in ("appealed", "abandoned", "no notice")
    ]
    notices = [
        {"denial_id": "D1", "claim_id": "appealed", "appeal_date": "last week"},
        {"denial_id": "D2", "claim_id": "abandoned"},
    ]
    denials_df = silver.current_denials(make_dataframe(spark, "claim_denials", notices))
    report_df = providers.provider_write_off_rate(
        claims_frame(spark, rows),
        providers_frame(spark, "P1"),
        denials_df,
        as_of=date(2024, 7, 1),
        min_claims=3,
    )
    assert collect_tuples(
        report_df, "denied_claims", "written_off_claims", "write_off_rate_pct"
    ) == [(3, 1, 33.33)]


def test_recovery_waterfall_accumulates_in_aging_bucket_order(spark):
    schema_ddl = "lob string, days_outstanding long, balance_amount decimal(18,2), recovery_score decimal(5,4)"
    balances_df = make_dataframe(
        spark,
        schema_ddl,
        [("MA", 200, 100, 0.1), ("MA", 5, 100, 0.9), ("MA", 45, 200, 0.5)],
    )
    waterfall_df = receivables.ar_recovery_waterfall(
        gold.with_aging_bucket(balances_df)
    )
    columns = (
        "expected_writeoff",
        "cumulative_expected_collections",
        "cumulative_recovery_pct_of_ar",
    )
    assert collect_tuples(waterfall_df, *columns) == [
        (10, 90, 22.5),
        (100, 190, 47.5),
        (90, 200, 50),
    ]


def test_budget_variance_of_exactly_five_percent_is_on_track(spark):
    actuals_by_year = {2021: "105.00", 2022: "105.01", 2023: "95.00", 2024: "94.99"}
    base_row = {"fiscal_month": 1, "department": "IT"}
    budget_lines_df = make_dataframe(
        spark,
        "budget_lines",
        [
            base_row | {"fiscal_year": year, "budget_amount": 100}
            for year in actuals_by_year
        ],
    )
    postings = [
        base_row | {"posting_id": year, "fiscal_year": year, "amount": amount}
        for year, amount in actuals_by_year.items()
    ]
    budget_actuals_df = gold.budget_actuals(
        budget_lines_df, make_dataframe(spark, "expense_postings", postings * 2)
    )
    expected_statuses = ["On Track", "Over Budget", "On Track", "Under Budget"]
    assert (
        values(dashboard.budget_variance(budget_actuals_df), "budget_status")
        == expected_statuses
    )
    assert values(
        budget.budget_variance_status(budget_actuals_df, year=2022), "period"
    ) == ["2022-01"]


def test_rolling_rate_equal_to_threshold_is_not_a_breach(spark):
    rates = {date(2024, 1, day): 0.88 for day in range(1, 9)}
    rates |= {date(2024, 2, 1): 0.8799, date(2024, 2, 20): 0.99, date(2024, 3, 1): 0.5}
    daily_kpis_df = make_dataframe(
        spark, "kpi_date date, collection_rate double", list(rates.items())
    )
    monthly_statuses = collect_tuples(
        kpis.kpi_monthly_status(daily_kpis_df), "days_below_threshold", "status"
    )
    assert monthly_statuses == [(0, "ok"), (1, "dipped"), (1, "below")]
    assert values(kpis.kpi_breach_months(daily_kpis_df), "month") == [date(2024, 3, 1)]


def test_cross_filter_applies_only_to_datasets_with_filter_column(spark):
    trend_rows = [
        ("MA", date(2024, 7, 1)),
        ("MA", date(2025, 1, 1)),
        ("COM", date(2024, 7, 1)),
        (None, None),
    ]
    datasets = {
        "trend": make_dataframe(spark, "lob string, service_month date", trend_rows),
        "budget": make_dataframe(spark, "department string", [("IT",), (None,)]),
    }
    filters = {
        "lob": one_of("MA"),
        "service_month": between(date(2024, 7, 1), date(2024, 12, 1)),
    }
    filtered = dashboard.apply_cross_filter(datasets, filters)
    assert collect_tuples(filtered["trend"]) == [("MA", date(2024, 7, 1))]
    assert collect_tuples(filtered["budget"]) == [("IT",), (None,)]


def test_cross_filter_registers_filtered_views_with_original_schema(
    spark, awkward_data
):
    queries.ds_cross_filter(spark, awkward_data, {"lob": one_of("COM")})
    unfiltered_df = queries.ds_ar_aging(spark, awkward_data)
    filtered_df = spark.table("ds_ar_aging_filtered")
    assert filtered_df.dtypes == unfiltered_df.dtypes
    assert filtered_df.collect() == [
        row for row in unfiltered_df.collect() if row.lob == "COM"
    ]
