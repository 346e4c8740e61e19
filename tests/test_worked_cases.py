"""Check entry points on small synthetic inputs against hand-calculated results for boundaries, ties and nulls."""

from collections import Counter
from datetime import date, timedelta

import pytest

from claimbook.catalog import ENTRY_POINTS
from claimbook.periods import AS_OF
from claimbook.sources.extracts import SCHEMAS
from tests.support import (
    collect_multiset,
    record,
    records,
    collect_tuples,
    write_extracts,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs an entry point on the given rows, leaving all other extracts empty."""

    def run_entry_point(name, **extracts):
        return ENTRY_POINTS[name](
            spark,
            write_extracts(tmp_path / name, **dict.fromkeys(SCHEMAS, []) | extracts),
        )

    return run_entry_point


def make_denial_notice(claim_id, notice_number=1, **overrides):
    return {
        "denial_id": f"{claim_id}-{notice_number}",
        "claim_id": claim_id,
    } | overrides


def make_peer_providers(*provider_ids):
    return [
        {"provider_id": provider_id, "specialty": "Imaging"}
        for provider_id in provider_ids
    ]


def history():
    """Return records for a corrected, resent and voided claim, a claim with no ID, and one that was never valid."""
    corrected = [record("A", record_seq=1), *[record("A", record_seq=2)] * 3]
    invalid = [("A", 3, 0), (None, 4, -1), ("B", 5, None)]
    return corrected + [
        record(claim_id, record_seq=seq, billed_amount=billed)
        for claim_id, seq, billed in invalid
    ]


def test_silver_rejects_accounts_for_every_dropped_row(run):
    rejects = run(
        "silver_rejects",
        bronze_claims=[*history(), record("C", record_seq=6, billed_amount="0.01")],
    )
    assert sorted(
        collect_tuples(
            rejects, "record_seq", "reason", "dropped_rows", "kept_record_seq"
        )
    ) == [
        (1, "superseded", 1, 2),
        (2, "repeated", 2, 2),
        (3, "invalid_amount", 1, 2),
        (4, "missing_claim_id", 1, None),
        (5, "invalid_amount", 1, None),
    ]


def test_audit_trail_links_balance_to_all_claim_records(run):
    balances = [
        {"ar_id": str(i), "claim_id": claim_id}
        for i, claim_id in enumerate(["A", "B", None, "a"])
    ]
    audit_trail = run("ar_audit_trail", bronze_claims=history(), ar_balances=balances)
    assert sorted(
        collect_tuples(audit_trail, "ar_id", "record_seq", "record_role", "copies")
    ) == [
        ("0", 1, "superseded", 1),
        ("0", 2, "current", 3),
        ("0", 3, "invalid", 1),
        ("1", 5, "invalid", 1),
        ("2", None, "no_source", 0),
        ("3", None, "no_source", 0),
    ]


def test_restatement_covers_old_and_new_months_and_ignores_stale_or_resent_records(run):
    march = {"service_date": "2024-03-31"}
    existing_claims = [
        record("moved", record_seq=1),
        record("same", record_seq=5, **march),
    ]
    batch = [
        record(
            "moved",
            record_seq=7,
            service_date="2024-02-01",
            claim_status="DENIED",
            paid_amount=None,
        ),
        record("same", record_seq=4, billed_amount=1, **march),
        record("same", record_seq=5, billed_amount=2, **march),
        record("open month", record_seq=8, service_date="2025-06-01"),
    ]
    assert collect_tuples(
        run("late_claim_restatement", bronze_claims=existing_claims, claim_batch=batch)
    ) == [
        (JANUARY, "MA", 1, 0, 0, 0, -100, -80),
        (FEBRUARY, "MA", 0, 1, 0, 1, 100, 0),
    ]


def test_network_status_uses_only_roster_effective_on_service_date(run):
    rosters = [
        {"provider_id": "P1", "roster_date": JANUARY, "is_network": True},
        {"provider_id": "P2", "roster_date": FEBRUARY, "is_network": True},
    ]
    claims = [
        record(day, service_date=day)
        for day in ("2023-12-31", "2024-01-01", "2024-01-31", "2024-02-01", "soon")
    ]
    current_providers = [{"provider_id": "P1", "is_network": False}]
    status = run(
        "network_status_at_service",
        bronze_claims=claims,
        provider_rosters=rosters,
        bronze_providers=current_providers,
    )
    assert collect_tuples(
        status.orderBy("claim_id"),
        "roster_date",
        "network_at_service",
        "network_changed",
    ) == [
        (None, None, False),
        (JANUARY, True, True),
        (JANUARY, True, True),
        (FEBRUARY, None, False),
        (None, None, False),
    ]


def test_orphans_are_counted_by_row_and_by_key(run):
    orphans = run(
        "dq_orphans",
        bronze_claims=history(),
        bronze_providers=make_peer_providers("P1"),
        ar_balances=[
            {"ar_id": str(i), "claim_id": claim_id}
            for i, claim_id in enumerate(["A", "B", "B", "A ", None])
        ],
        claim_denials=[make_denial_notice("A", 1), make_denial_notice("A", 2)],
    )
    assert sorted(collect_tuples(orphans)) == [
        ("ar_to_claim", 5, 1, 3, 2, False),
        ("claim_to_member", 1, 1, 0, 0, False),
        ("claim_to_provider", 1, 0, 0, 0, True),
        ("denial_to_claim", 1, 0, 0, 0, True),
    ]


def test_kpi_upsert_recomputes_only_the_two_report_months_even_if_empty(run):
    existing_claims = [
        record("old", record_seq=1),
        record("moved", record_seq=2, service_date="2025-05-31"),
    ]
    batch = [
        record("old", record_seq=3, claim_status="DENIED"),
        record(
            "moved",
            record_seq=4,
            service_date="2025-06-01",
            billed_amount=32,
            paid_amount=1,
        ),
    ]
    kpis = run("upsert_month_kpi", bronze_claims=existing_claims, claim_batch=batch)
    assert sorted(
        collect_tuples(
            kpis, "kpi_date", "denial_rate", "collection_rate", "claims_received"
        )
    ) == [
        (JANUARY, 0.0, 0.8, 1),
        (date(2025, 5, 1), None, None, 0),
        (date(2025, 6, 1), 0.0, 0.0313, 1),
    ]


def test_provider_rank_keeps_ties_for_third_and_includes_lower_ranks_in_average(run):
    volumes = {
        "A": (10, 5),
        "B": (10, 4),
        "C": (10, 3),
        "D": (20, 6),
        "E": (10, 0),
        "F": (9, 9),
    }
    claims = [
        claim
        for provider_id, counts in volumes.items()
        for claim in records(*counts, provider_id=provider_id)
    ]
    ranked = run(
        "provider_rank_in_state",
        bronze_claims=claims,
        bronze_providers=make_peer_providers(*volumes),
    )
    columns = ("provider_id", "denial_rank_in_state", "state_specialty_avg_denial_rate")
    assert sorted(collect_tuples(ranked, *columns)) == [
        ("A", 1, 30.0),
        ("B", 2, 30.0),
        ("C", 3, 30.0),
        ("D", 3, 30.0),
    ]


def test_peer_deviation_of_exactly_two_points_is_not_an_outlier(run):
    claims = records(25, 1, provider_id="A") + records(10, provider_id="B")
    claims += records(24, 1, provider_id="A", state=None) + records(
        10, provider_id="B", state=None
    )
    deviations = run(
        "provider_peer_deviation",
        bronze_claims=claims,
        bronze_providers=make_peer_providers("A", "B"),
    )
    assert collect_tuples(
        deviations, "state", "deviation_from_peer_avg", "peer_comparison"
    ) == [
        (None, 2.09, "outlier"),
        ("AZ", 2.0, "within_range"),
        ("AZ", -2.0, "within_range"),
        (None, -2.09, "within_range"),
    ]


def test_ytd_sums_rounded_monthly_totals_and_resets_in_january(run):
    service_dates = ("2023-12-31", "2024-01-01", "2024-12-31", "2025-01-01")
    claims = [
        *(record(service_date=day, paid_amount="10.50") for day in service_dates),
        record(claim_status="PENDING"),
    ]
    report = run("ytd_collections", bronze_claims=claims)
    assert collect_tuples(
        report, "monthly_collected", "ytd_collected", "ytd_billed"
    ) == [
        (11, 11, 100),
        (11, 22, 200),
        (11, 11, 100),
    ]


def test_yoy_compares_only_with_previous_year(run):
    paid_by_date = {"2023-01-31": 1, "2024-01-01": 2, "2022-02-01": 3, "2024-02-29": 3}
    claims = [
        record(service_date=day, billed_amount=3, paid_amount=amount)
        for day, amount in paid_by_date.items()
    ]
    assert collect_tuples(
        run("collection_rate_yoy", bronze_claims=[*claims, record(lob="ma")])
    ) == [
        (JANUARY, 1, 66.6667, 33.3333, 33.3334),
        (FEBRUARY, 1, 100.0, None, None),
    ]


def test_all_finance_measures_match_expected_values(run):
    columns = (
        "ar_id",
        "claim_id",
        "balance_amount",
        "days_outstanding",
        "recovery_score",
    )
    balances = [
        ("1", "D", "10.05", 10, "0.5"),
        ("2", "D", -4, 21, None),
        ("3", "P", 0, None, "0.0001"),
    ]
    extracts = {
        "ar_balances": [
            dict(zip(columns, balance))
            for balance in [*balances, ("4", "unknown", None, None, None)]
        ],
        "bronze_claims": [
            record("D", claim_status="DENIED", paid_amount=None),
            record("P"),
        ],
        "claim_denials": [
            make_denial_notice("D", appeal_date="soon"),
            make_denial_notice("P", appeal_date="", appeal_outcome="approved"),
        ],
    }
    overall = run("metric_query", **extracts).where("dimension = 'all'")
    assert collect_tuples(overall) == [
        (
            "all",
            None,
            6.05,
            4,
            66.67,
            26.67,
            15.5,
            0.2501,
            300.0,
            80.0,
            150.0,
            33.33,
            5.03,
        )
    ]
    assert collect_tuples(run("mv_sql", **extracts)) == [
        (
            "MA",
            None,
            6.05,
            3,
            66.67,
            26.67,
            15.5,
            0.2501,
            300.0,
            80.0,
            150.0,
            33.33,
            5.03,
        ),
        (None, None, None, 1, *[None] * 9),
    ]


def test_target_is_not_met_when_measure_equals_target(run):
    claims = records(50, 3, paid_amount=91)
    balances = [
        {"ar_id": "1", "claim_id": claims[0]["claim_id"], "days_outstanding": 39}
    ]
    status = run("mv_target_status", bronze_claims=claims, ar_balances=balances)
    assert dict(collect_tuples(status, "measure", "is_met")) == {
        "denial_rate": False,
        "collection_rate": True,
        "avg_days_in_ar": True,
        "appeal_approval_rate": None,
    }


def test_appeal_approval_rate_excludes_pending_appeals(run):
    appeals = [
        make_denial_notice(outcome, appeal_date="2024-01-01", appeal_outcome=outcome)
        for outcome in ("approved", "denied", "pending")
    ]
    unappealed = [
        make_denial_notice("A", denial_amount=101),
        make_denial_notice("B", appeal_outcome="approved"),
    ]
    assert collect_tuples(
        run("appeal_opportunity", claim_denials=appeals + unappealed)
    ) == [(None, None, 2, 101.0, 50.0, 51.0)]


def test_overpayments_do_not_offset_underpayments(run):
    amounts = [(100, 20), (100, "19.99"), (50, None), (None, 0)]
    claims = [
        record(allowed_amount=allowed, member_liability=liability)
        for allowed, liability in amounts
    ]
    assert collect_tuples(run("contract_underpayments", bronze_claims=claims)) == [
        (JANUARY, "MA", 3, 1, 0.01, 0.0)
    ]


def test_submission_triangle_measures_lag_in_calendar_months(run):
    submit_dates = ("2023-12-01", "2024-01-31", "2024-02-01", None)
    claims = [
        record(service_date="2024-01-31", submit_date=day) for day in submit_dates
    ]
    assert collect_tuples(run("submission_triangle", bronze_claims=claims)) == [
        (JANUARY, 0, 2, 200.0, 66.67),
        (JANUARY, 1, 1, 100.0, 100.0),
    ]


def test_balance_is_neglected_after_thirty_days_or_if_never_worked(run):
    balance_activity = [
        (10, str(AS_OF - timedelta(30))),
        (20, str(AS_OF - timedelta(31))),
        (40, None),
        (0, None),
    ]
    balances = [
        {
            "ar_id": str(amount),
            "balance_amount": amount,
            "last_worked_date": day,
            "recovery_score": "0.5",
        }
        for amount, day in balance_activity
    ]
    assert collect_tuples(run("ar_neglected_balances", ar_balances=balances)) == [
        (None, None, 3, 2, 66.67, 30.0)
    ]


def test_variance_drivers_break_ties_by_cost_center_id_and_deduplicate_postings(run):
    period = {"fiscal_year": 2024, "fiscal_month": 1, "department": "IT"}
    budget = [{"budget_line_id": 1, "cost_center_id": 1, "budget_amount": 10, **period}]
    postings = [
        {"posting_id": center_id, "cost_center_id": center_id, "amount": 10, **period}
        for center_id in range(1, 8)
    ]
    drivers = run(
        "budget_variance_drivers",
        budget_lines=budget,
        expense_postings=postings + postings[-1:],
    )
    expected = Counter((center_id, 10.0, center_id - 1) for center_id in range(2, 7))
    assert (
        collect_multiset(drivers, "cost_center_id", "overspend", "rank_in_department")
        == expected
    )
