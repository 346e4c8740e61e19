"""Test approximate aggregations against exact brute-force results."""

from bisect import bisect_left, bisect_right
from itertools import product

import pytest
from pyspark.sql import functions as F

from claimbook.plain_sql import plain_sql
from claimbook.reports import estimates, queries
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    run_duckdb_sql,
    collect_tuples,
)


def is_near_quantile(estimate, sorted_values, quantile):
    """Return whether the estimate is an input value within rank tolerance of `quantile`, or null for empty input."""
    if not sorted_values:
        return estimate is None
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.002 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= len(sorted_values) * quantile
        <= max_rank + tolerance
    )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_distinct_counts_are_exact_within_sketch_capacity(spark, request, data):
    location = request.getfixturevalue(data)
    assert_matches_sql(
        queries.approx_members_served(spark, location),
        plain_sql("members_served"),
        location,
    )


def test_large_distinct_counts_are_within_tolerance_and_unaffected_by_duplicates_or_partitioning(
    spark,
):
    records_df = spark.range(150_000).selectExpr(
        "'C' AS claim_id",
        "1 AS billed_amount",
        "'MA' AS lob",
        "format_string('2024-0%d-01', id % 3 + 1) AS service_date",
        "'' AS submit_date",
        "string(id) AS member_id",
        "CAST(NULL AS STRING) AS provider_id",
    )
    columns = ("grain", "service_month", "members", "providers")
    approx_counts = collect_multiset(
        estimates.approx_members_served(records_df), *columns
    )
    for grain, _, members, providers in approx_counts:
        assert (members, providers) == (
            pytest.approx(50_000 if grain == "lob_month" else 150_000, rel=0.03),
            0,
        )
    assert (
        collect_multiset(
            estimates.approx_members_served(
                records_df.union(records_df).repartition(3)
            ),
            *columns,
        )
        == approx_counts
    )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_percentiles_are_within_rank_tolerance(spark, request, data):
    location = request.getfixturevalue(data)
    exact_values = {
        row["claim_type"]: row
        for row in run_duckdb_sql(
            plain_sql("sorted_claim_values"), location
        ).to_pylist()
    }
    rows = queries.approx_claim_percentiles(spark, location).collect()
    assert sorted(map(str, exact_values)) == sorted(str(row.claim_type) for row in rows)
    for row in rows:
        assert (row.claim_count, row.lag_count) == tuple(
            len(exact_values[row.claim_type][metric]) for metric in ("billed", "lag")
        )
        for metric, percentile in product(("billed", "lag"), (50, 90, 99)):
            assert is_near_quantile(
                row[f"{metric}_p{percentile}"],
                exact_values[row.claim_type][metric],
                percentile / 100,
            )


def test_lag_percentiles_are_null_when_all_lags_are_null(spark):
    columns = {
        "claim_type": F.lit("DME"),
        "billed_amount": F.lit(5),
        "days_to_submit": F.lit(None).cast("int"),
    }
    result_df = estimates.approx_claim_percentiles(spark.range(1).withColumns(columns))
    assert collect_tuples(result_df) == [("DME", 1, 0, 5.0, 5.0, 5.0, None, None, None)]
