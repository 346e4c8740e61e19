"""Tests for X12 835 ingestion. Payers, patients and claims are synthetic, and malformed segments are intentional."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from claimbook.plans import posting
from claimbook.reports.payments import cash_reconciliation, days_to_payment
from claimbook.sources import remittance
from claimbook.sources.tables import Table
from tests.awkward_data import build_remittance_file
from tests.support import (
    collect_multiset,
    claims_frame,
    make_dataframe,
    max_rows_per_file,
    record,
    collect_tuples,
)

SEGMENTS = [
    "GS*HP*SENDER*RECEIVER*20250701*0600*1*X*005010X221A1",
    "ST*835*0001",
    "BPR*I*55.5*C*CHK************20250701",
    "TRN*1*CHECK-1*1000000000",
    "N1*PR*FIRST PLAN",
    "N1*PE*THE CLINIC",
    "LX*1",
    "CLP*C1*1*100*60.5*10*12*PAYER-1",
    "NM1*QC*1*MCCLP*ADA",
    "CAS*PR*1*4**2*6",
    "SVC*HC:99213*100*60.5",
    "CAS*CO*45*29.50",
    "CLP*C2*4*80*0",
    "CAS*CO*16*.5**197*79.5",
    "PLB*0000000001*20251231*WO:1*7*L6*-2",
    "SE*15*0001",
    "CLP*C9*1*5*5",
    "ST*835*0002",
    "BPR*I*1*C*CHK************20250230",
    "N1*PR*SECOND PLAN",
    "CAS*CO*45*1",
    "CLP*C1*22*-100*-60.5",
    "CLP*C3*1*1O0*5",
    "CAS*CO*45*95",
    "CLP**1*5*5",
    "<html>",
    "SE*10*0002",
]


@pytest.mark.parametrize(
    "delimiters", [("*", ":", "~", "\r\n"), ("|", "\\", "!", ""), ("*", ">", "\n", "")]
)
def test_segments_are_assigned_to_parent_claim_and_deposit(
    spark, schema, tmp_path, delimiters
):
    input_dir = tmp_path / "remittances"
    input_dir.mkdir()
    (input_dir / "a.835").write_text(
        build_remittance_file([*SEGMENTS, "ST*835*0003", "CLP*C4*1*5*5"], *delimiters)
    )
    (input_dir / "b.835").write_text("CAS*CO*45*3~")
    remittance.load_remittances(schema, remittance.read_files(spark, str(input_dir)))

    columns = (
        "claim_id",
        "claim_status",
        "paid_amount",
        "adjusted_amount",
        "is_balanced",
        "denial_code",
        "payer_name",
    )
    assert collect_tuples(
        schema.read(remittance.PAYMENTS_TABLE).orderBy("claim_no"), *columns
    ) == [
        ("C1", "PAID", Decimal("60.5"), Decimal("39.5"), True, None, "FIRST PLAN"),
        ("C2", "DENIED", 0, 80, True, "CO-197", "FIRST PLAN"),
        ("C1", "REVERSED", Decimal("-60.5"), 0, False, None, "SECOND PLAN"),
    ]
    columns = (
        "claim_no",
        "cas_no",
        "slot",
        "service_line",
        "procedure_code",
        "carc_code",
        "adjustment_amount",
    )
    assert sorted(
        collect_tuples(schema.read(remittance.ADJUSTMENTS_TABLE), *columns)
    ) == [
        (1, 1, 1, 0, None, "PR-1", 4),
        (1, 1, 2, 0, None, "PR-2", 6),
        (1, 2, 1, 1, "99213", "CO-45", 29.5),
        (2, 1, 1, 0, None, "CO-16", 0.5),
        (2, 1, 2, 0, None, "CO-197", 79.5),
    ]
    columns = (
        "trace_number",
        "payment_date",
        "loaded_claims",
        "rejected_claims",
        "provider_adjustments",
        "imbalance",
    )
    assert collect_tuples(
        schema.read(remittance.DEPOSITS_TABLE).orderBy("transaction_no"),
        *columns,
        "segment_count_ok",
    ) == [
        ("CHECK-1", date(2025, 7, 1), 2, 0, 5, 0, True),
        (None, None, 1, 2, 0, 61.5, True),
    ]
    assert dict(
        collect_tuples(schema.read(remittance.QUARANTINE_TABLE), "segment_no", "reason")
    ) == {
        1: "not_a_remittance_file",
        18: "outside_transaction",
        22: "outside_claim",
        24: "invalid_amount",
        25: "invalid_amount",
        26: "missing_claim_id",
        27: "not_a_segment",
        29: "unfinished_transaction",
        30: "unfinished_transaction",
    }


def test_reason_code_in_multiple_categories_does_not_duplicate_payments(spark):
    payments_df = make_dataframe(
        spark, "denial_code string", [("CO-16",), ("CO-96",), (None,)]
    )
    codes_df = make_dataframe(
        spark,
        "denial_codes",
        [("missing_data", "CO-16", "", ""), ("coding_error", "CO-16", "", "")],
    )
    assert collect_multiset(
        remittance.with_denial_category(payments_df, codes_df)
    ) == Counter([("CO-16", "coding_error"), ("CO-96", None), (None, None)])


def make_deposit_files(spark, *deposits):
    """Build a DataFrame with one remittance file per deposit, arriving on consecutive days.

    Each deposit is a tuple of (trace_number, payment_date, *claim_segments).
    """
    rows = []
    for day, (trace_number, payment_date, *claim_segments) in enumerate(deposits, 1):
        segments = [
            "ST",
            f"BPR{'*' * 16}{payment_date}",
            f"TRN*1*{trace_number}*PAYER",
            *claim_segments,
            "SE",
        ]
        rows.append((-day, datetime(2025, 1, day), build_remittance_file(segments)))
    return make_dataframe(spark, "remittance_files", rows)


def test_partition_size_stays_bounded_as_file_count_grows(spark, monkeypatch):
    content = build_remittance_file(SEGMENTS)
    monkeypatch.setattr(remittance, "TEXT_BYTES_PER_TASK", 10 * len(content))
    for file_count in (100, 400):
        files_df = make_dataframe(
            spark,
            "remittance_files",
            [(file_id, datetime(2025, 1, 1), content) for file_id in range(file_count)],
        )
        segments_df = remittance.read_segments(files_df)
        segments_per_file = content.count("~")
        assert segments_df.count() == file_count * segments_per_file
        assert max_rows_per_file(segments_df) <= 25 * segments_per_file


@pytest.mark.parametrize("failing_table", [posting.LEDGER, posting.POSTED_FILES])
def test_deposit_is_posted_exactly_once_across_reruns_and_failures(
    spark, schema, monkeypatch, failing_table
):
    files_df = make_deposit_files(
        spark,
        ("T1", "", "CLP*A*1*9*5"),
        ("T1", "", "CLP*A*1*9*6"),
        ("", "", "CLP*B*1*9*7"),
    )
    posting.post_new_files(schema, files_df.where("file_id = -1"))
    original_append = Table.append

    def append_or_fail(table, df):
        if table.location.endswith(failing_table):
            raise OSError("power cut")
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "append", append_or_fail)
        posting.post_new_files(schema, files_df)
    for _ in range(2):
        posting.post_new_files(schema, files_df)
    assert sorted(
        collect_tuples(schema.read(posting.LEDGER), "claim_id", "paid_amount")
    ) == [("A", 5), ("B", 7)]


def test_reversals_are_netted_without_changing_payment_date(spark):
    first_deposit = (
        "T1",
        "20250111",
        "CLP*matched*1*100*80",
        "CLP*short*1*100*80",
        "CLP*unknown_claim*1*1*1",
    )
    second_deposit = ("T2", "20250114", "CLP*short*22*-100*-80", "CLP*over*1*100*80.01")
    payments_df = remittance.get_deduplicated_payments(
        make_deposit_files(spark, first_deposit, second_deposit, first_deposit)
    )
    dates = {"service_date": "2025-01-01", "submit_date": "2025-01-01"}
    expected_diffs = {
        "matched": 0,
        "short": -80,
        "over": Decimal("0.01"),
        "not_remitted": -80,
    }
    claims_df = claims_frame(
        spark,
        [
            *(record(outcome, **dates) for outcome in expected_diffs),
            record(submit_date="2024-12-31"),
        ],
    )
    reconciled = collect_tuples(
        cash_reconciliation(payments_df, claims_df, date(2025, 1, 1)),
        "claim_id",
        "outcome",
        "difference",
    )
    assert sorted(reconciled) == sorted(
        (outcome, outcome, diff)
        for outcome, diff in (expected_diffs | {"unknown_claim": 1}).items()
    )
    assert collect_tuples(days_to_payment(payments_df, claims_df)) == [
        (None, 5, 3, 11.0, 10, 13, 11.0)
    ]
