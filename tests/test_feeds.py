"""Tests for CSV ingestion and export. All people and claims are synthetic, and malformed lines are intentional."""

import csv
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from claimbook.sources import feeds
from claimbook.sources.export import read_export, write_export
from claimbook.sources.landing import land_files
from tests.awkward_data import NOTES
from tests.support import (
    collect_multiset,
    claim_line,
    write_landing_file,
    make_dataframe,
    settings,
    collect_tuples,
)

TINY_SPLITS = {"spark.sql.files.maxPartitionBytes": "700"}


def test_load_feeds_applies_feed_schemas_and_quarantines_invalid_rows(schema, tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir,
        "claims",
        "july 1+2.csv",
        ["header", claim_line("C1"), "", claim_line("C2", "$4")],
        "\r\n",
    )
    write_landing_file(
        landing_dir,
        "members",
        "m.csv",
        ["header", 'M1," Zoë ","O""Test, Jr.",,,,,,,TRUE'],
    )
    write_landing_file(
        landing_dir, "providers", "p.csv", ["header", "P1,0000000001,,,,,,false,0.9"]
    )
    write_landing_file(landing_dir, "faxes", "f.csv", ["header", claim_line("C3")])
    feeds.load_feeds(schema, str(landing_dir))

    assert collect_tuples(
        schema.read("bronze_claims"), "claim_id", "state", "file_name"
    ) == [("C1", "AZ", "july 1+2.csv")]
    members = collect_tuples(
        schema.read("bronze_members"), "first_name", "last_name", "gender", "is_active"
    )
    assert members == [(" Zoë ", 'O"Test, Jr.', None, True)]
    assert collect_tuples(
        schema.read("bronze_providers"), "npi", "contract_rate_pct"
    ) == [("0000000001", Decimal("0.9"))]
    assert collect_multiset(
        schema.read(feeds.QUARANTINE_TABLE), "file_name", "reason", "raw_text"
    ) == Counter(
        [
            ("july 1+2.csv", "invalid_billed_amount", claim_line("C2", "$4")),
            ("f.csv", "unknown_feed", claim_line("C3")),
        ]
    )


def test_missing_landing_path_raises_without_writing_tables(schema, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        feeds.load_feeds(schema, str(tmp_path / "lnading"))
    assert schema.table_names() == []


def test_load_feeds_does_not_overwrite_numbered_claim_records(spark, schema, tmp_path):
    schema.table("bronze_claims").replace(make_dataframe(spark, "bronze_claims", []))
    write_landing_file(
        tmp_path / "landing", "claims", "a.csv", ["header", claim_line("C1")]
    )
    with pytest.raises(ValueError, match="their own schema"):
        feeds.load_feeds(schema, str(tmp_path / "landing"))


def test_multi_split_read_skips_only_the_header(spark, schema, tmp_path):
    write_landing_file(
        tmp_path / "landing",
        "claims",
        "big.csv",
        [claim_line(f"C{i}") for i in range(101)],
    )
    with settings(spark, TINY_SPLITS):
        feeds.load_feeds(schema, str(tmp_path / "landing"), only_feed="claims")
    assert collect_multiset(schema.read("bronze_claims"), "claim_id") == Counter(
        (f"C{i}",) for i in range(1, 101)
    )


def test_land_files_splits_large_file_into_ordered_parts_without_data_loss(
    spark, schema, tmp_path
):
    lines = ["header", *(claim_line(f"C{i}") for i in range(24))]
    archived_rows = [
        ("big.csv", line_no, "claims", line, datetime(2025, 7, 1))
        for line_no, line in enumerate(lines, 1)
    ]
    landing_dir = tmp_path / "landing"
    land_files(
        make_dataframe(spark, "landing_lines", archived_rows[::-1]),
        str(landing_dir),
        lines_per_part=10,
    )

    parts = [
        path.read_text().splitlines() for path in sorted(landing_dir.rglob("part-*"))
    ]
    assert list(map(len, parts)) == [10, 10, 5]
    assert [line for part in parts for line in part] == lines
    feeds.load_feeds(schema, str(landing_dir), only_feed="claims")
    assert collect_tuples(schema.read(feeds.AUDIT)) == [
        ("claims", "big.csv", 24, 24, 0)
    ]


def test_export_writes_standard_csv_and_overwrites_previous_export(spark, tmp_path):
    notes_df = make_dataframe(spark, "id int, note string", list(enumerate(NOTES)))
    write_export(notes_df.limit(1), str(tmp_path))
    export_dir = write_export(notes_df, str(tmp_path))
    assert {path.parent for path in tmp_path.glob("*/*.csv")} == {Path(export_dir)}

    exported_notes = {}
    for path in Path(export_dir).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            exported_notes |= {
                int(row["id"]): row["note"] for row in csv.DictReader(file, strict=True)
            }
    assert exported_notes == {note_id: note or "" for note_id, note in enumerate(NOTES)}
    round_trip_rows = collect_multiset(
        read_export(spark, str(tmp_path), notes_df.schema)
    )
    assert round_trip_rows == Counter(
        (note_id, note or None) for note_id, note in enumerate(NOTES)
    )
