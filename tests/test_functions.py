import csv
import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimbook.functions.codes import standard_code
from claimbook.functions.csv import record_error, split_record
from claimbook.functions.dates import iso_date, iso_or_us_date, timestamp_ntz_lit
from claimbook.functions.exact import percent, ratio
from claimbook.functions.receivables import aging_bucket, bucket_order, is_critical
from claimbook.periods import month_start
from tests.support import make_dataframe, settings, collect_tuples, values


def evaluate_on_inputs(spark, data_type, column_fn, inputs):
    df = make_dataframe(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(collect_tuples(df, "value", column_fn(F.col("value"))))


def round_half_away_from_zero(value, places):
    scaled_magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(scaled_magnitude if value >= 0 else -scaled_magnitude, 10**places)


@pytest.mark.parametrize("places", [0, 1, 2, 4])
def test_ratio_and_percent_round_the_exact_quotient(spark, places):
    rng = random.Random(places)
    cents = [
        (
            rng.randint(-(10**digits), 10**digits),
            rng.choice([8, -16, 400, 3, 10**9 + 7]),
        )
        for digits in range(18)
    ]
    cents += [
        (numerator, denominator)
        for numerator in range(-40, 41)
        for denominator in (8, 16, -160, 3_200)
    ]
    # Values at and around a rounding midpoint, differing by less than decimal division can resolve.
    cents += [(5 * 10**15 + offset, 10 ** (16 + places)) for offset in (-1, 0, 1)]
    df = make_dataframe(
        spark,
        "n decimal(28,2), d decimal(28,2)",
        [(Decimal(n) / 100, Decimal(d) / 100) for n, d in cents],
    )
    for n, d, quotient, percentage in collect_tuples(
        df, "n", "d", ratio("n", "d", places), percent("n", "d", places)
    ):
        assert quotient == round_half_away_from_zero(Fraction(n) / Fraction(d), places)
        assert percentage == round_half_away_from_zero(
            100 * Fraction(n) / Fraction(d), places
        )


def test_ratio_is_null_for_zero_denominator_or_null_operand(spark):
    df = make_dataframe(spark, "n long, d long", [(1, 0), (0, 0), (None, 1), (1, None)])
    assert collect_tuples(df, ratio("n", "d", 2)) == [(None,)] * 4


def test_iso_date_parses_only_strict_iso_dates(spark):
    invalid_inputs = [
        None,
        "",
        "2024",
        "2023-02-29",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-29\n",
        "0000-01-01",
        "02/29/2024",
    ]
    expected = dict.fromkeys(invalid_inputs) | {
        "2024-02-29": date(2024, 2, 29),
        "9999-12-31": date.max,
    }
    assert evaluate_on_inputs(spark, "string", iso_date, expected) == expected


def test_iso_or_us_date_accepts_us_format_and_surrounding_spaces(spark):
    expected = {
        " 03/04/2024 ": date(2024, 3, 4),
        "2024-03-04 ": date(2024, 3, 4),
        "3/4/2024": None,
        "13/01/2024": None,
    }
    assert evaluate_on_inputs(spark, "string", iso_or_us_date, expected) == expected


def test_standard_code_normalizes_only_spaces_and_ascii_letters(spark):
    expected = {" ma ": "MA", "straße": "STRAßE", "a\t": "A\t", "  ": None, None: None}
    assert evaluate_on_inputs(spark, "string", standard_code, expected) == expected
    assert (
        evaluate_on_inputs(
            spark, "string", lambda code: standard_code(standard_code(code)), expected
        )
        == expected
    )


def test_aging_bucket_upper_bounds_are_inclusive(spark):
    days_df = make_dataframe(
        spark,
        "days long",
        [(days,) for days in (-1, 30, 31, 60, 61, 90, 91, 120, 121, None)],
    )
    bucketed_df = days_df.withColumn(
        "aging_bucket", aging_bucket(F.col("days"))
    ).withColumn("order", bucket_order())
    assert values(bucketed_df, "order") == [1, 1, 2, 2, 3, 3, 4, 4, 5, None]
    assert values(bucketed_df, "aging_bucket")[-3:] == ["91-120", "120+", None]


def test_is_critical_thresholds_are_exclusive(spark):
    boundary_rows = [
        ("120+", "10000.00", "0.19"),
        ("120+", "10000.01", "0.20"),
        ("91-120", "10000.01", "0.19"),
    ]
    schema_ddl = (
        "aging_bucket string, balance_amount decimal(18,2), recovery_score decimal(5,4)"
    )
    balances_df = make_dataframe(
        spark, schema_ddl, [*boundary_rows, ("120+", "10000.01", "0.19")]
    )
    assert collect_tuples(balances_df, is_critical()) == [
        (False,),
        (False,),
        (False,),
        (True,),
    ]


def test_timestamp_ntz_lit_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": "America/Chicago"}):
        assert collect_tuples(spark.range(1), timestamp_ntz_lit(dst_gap_timestamp)) == [
            (dst_gap_timestamp,)
        ]


def test_month_start_crosses_year_boundaries():
    assert month_start(date(2025, 1, 31), -1) == date(2024, 12, 1)
    assert month_start(datetime(2024, 12, 5, 6), 13) == date(2026, 1, 1)


def test_split_record_matches_stdlib_csv_for_properly_quoted_lines(spark):
    rng = random.Random(1)
    lines = {"".join(rng.choices('a,," ', k=rng.randint(1, 9))) for _ in range(4_000)}
    fields_by_line = evaluate_on_inputs(spark, "string", split_record, lines)
    valid_records = {
        line: fields for line, fields in fields_by_line.items() if fields is not None
    }
    assert sum('"' in line for line in valid_records) > 50
    assert valid_records == {
        line: next(csv.reader([line], strict=True)) for line in valid_records
    }


def test_record_error_returns_first_validation_error(spark):
    record_schema = StructType.fromDDL(
        "name string, amount decimal(5,2), active boolean"
    )
    expected = {
        'x,"-999.99",TRUE': None,
        ',"",': None,
        'x"y,1,true': "bad_quoting",
        '"x,1,true': "bad_quoting",
        "x,1": "wrong_field_count",
        "x,1,true,": "wrong_field_count",
        "x,1.005,maybe": "invalid_amount",
        "x,1000,true": "invalid_amount",
        "x,1,yes": "invalid_active",
    }
    assert (
        evaluate_on_inputs(
            spark,
            "string",
            lambda line: record_error(split_record(line), record_schema),
            expected,
        )
        == expected
    )
