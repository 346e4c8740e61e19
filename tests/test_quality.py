from datetime import date

import pytest

from claimbook.quality.checks import QualityGateError, claim_checks, enforce
from claimbook.quality.queries import dq_report
from tests.support import claims_frame, record, records, collect_tuples, write_extracts

MONTH = date(2024, 1, 1)


def test_quality_gate_error_lists_every_failed_check(spark):
    rows = [
        record("A"),
        record("A"),
        record("A"),
        record(None),
        record(None, billed_amount=0),
    ]
    report_df = claim_checks(claims_frame(spark, rows), MONTH)
    assert collect_tuples(report_df)[:2] == [
        ("duplicate_keys", "fail", 1.0, False),
        ("invalid_amounts", "fail", 1.0, False),
    ]
    with pytest.raises(QualityGateError, match="duplicate_keys.*invalid_amounts"):
        enforce(report_df)


@pytest.mark.parametrize(
    "total, denied, observed, passed",
    [
        (50, 1, 2.0, True),
        (51, 1, 1.96, False),
        (5, 1, 20.0, True),
        (1_999, 400, 20.01, False),
        (0, 0, None, True),
    ],
)
def test_out_of_range_denial_rate_warns_without_raising(
    spark, caplog, total, denied, observed, passed
):
    report_df = claim_checks(claims_frame(spark, records(total, denied)), MONTH)
    assert collect_tuples(report_df)[2] == (
        "denial_rate_range",
        "warn",
        observed,
        passed,
    )
    enforce(report_df)
    assert ("denial_rate_range" not in caplog.text) == passed


def test_dq_report_raises_on_missing_source_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="bronze_members"):
        dq_report(
            spark, write_extracts(tmp_path, bronze_claims=[], bronze_providers=[])
        )
