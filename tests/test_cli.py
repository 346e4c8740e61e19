import csv
from pathlib import Path

import pytest

from claimbook.cli import main
from tests.support import make_dataframe, collect_tuples

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def exported(capsys, tmp_path):
    """Return a helper that runs a command with `--export` and returns the exported rows."""

    def run(*args):
        assert main([*args, "--export", str(tmp_path / "export")]) == 0
        files = sorted(Path(capsys.readouterr().out.strip()).glob("*.csv"))
        return [
            row
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]

    return run


def test_options_are_passed_to_report(exported, sample_data):
    rows = exported("month_end_summary", sample_data, "--month", "2023-04")
    assert {row["service_month"] for row in rows} == {"2023-04-01"}


def test_queries_metric_view_with_filters(exported, sample_data):
    filters = "lob=MA,MCD;service_month=2024-01-01..2024-02-01"
    rows = exported(
        "ask",
        sample_data,
        "claim_count",
        "--view=claims",
        "--by=lob,service_month",
        "--where",
        filters,
    )
    assert [(row["lob"], row["service_month"]) for row in rows] == [
        (lob, month) for lob in ("MA", "MCD") for month in ("2024-01-01", "2024-02-01")
    ]


def test_restores_and_queries_table(spark, exported, schema):
    for number in (1, 2):
        schema.table("numbers").replace(make_dataframe(spark, "n int", [(number,)]))
    assert exported("show", schema.location, "numbers", "--version", "0") == [
        {"n": "1"}
    ]
    assert exported("restore", schema.location, "numbers", "0")[0]["row_count"] == "1"
    assert exported("sql", schema.location, "SELECT n + 10 AS n FROM numbers") == [
        {"n": "11"}
    ]


def test_alters_updates_and_merges_into_table(spark, exported, schema):
    schema.table("rates").replace(
        make_dataframe(spark, "tier int", [(1,), (2,)]), keys=["tier"]
    )
    exported("alter", schema.location, "rates", "rate", "decimal(3,2)")
    exported("update", schema.location, "rates", "rate", "tier / 4", "rate IS NULL")
    change_counts = exported(
        "merge",
        schema.location,
        "rates",
        "SELECT tier + 1 AS tier, 0.5 AS rate FROM rates",
    )
    assert change_counts == [{"row_change": "inserted", "count": "1"}]
    assert dict(collect_tuples(schema.read("rates"))) == {1: 0.25, 2: 0.5, 3: 0.5}
    assert [
        (row["table_name"], row["row_count"])
        for row in exported("tables", schema.location)
    ] == [("rates", "3")]


def test_saved_model_scores_pending_claims(exported, awkward_data, schema):
    training_output = {
        row["claim_id"]: row
        for row in exported(
            "denial_risk_model", awkward_data, "--target", schema.location
        )
    }
    scored_rows = exported(
        "score_claims", awkward_data, schema.path("models/denial_risk")
    )
    assert {
        row["claim_id"]: row["denial_risk"]
        for row in scored_rows
        if row["claim_id"] in training_output
    } == {
        claim_id: row["denial_risk"]
        for claim_id, row in training_output.items()
        if not row["was_denied"]
    }


def test_user_error_prints_message_and_returns_nonzero_exit_code(schema, capsys):
    assert main(["history", schema.location, "absent"]) == 1
    assert "There is no table" in capsys.readouterr().err
