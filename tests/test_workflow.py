import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from claimbook.concurrency import run_concurrently
from claimbook.layers.access import Layers
from claimbook.layers.queries import append_month_claims, build_silver_claims
from claimbook.periods import RUN_TIME
from claimbook.plain_sql import plain_sql
from claimbook.plans.queries import initial_load, month_end_close, month_end_workflow
from claimbook.plans.workflow import RUN_LOG, Task, WorkflowFailedError, run_tasks
from claimbook.reports.dashboard import CONTROL_COLUMNS
from claimbook.reports.queries import ds_claims_trend, ds_kpi_trend
from claimbook.sources.extracts import SCHEMAS
from claimbook.sources.queries import table_detail, update_where
from tests.support import (
    assert_matches_sql,
    make_dataframe,
    record,
    collect_tuples,
    values,
    write_extracts,
)

QUERY_BY_TABLE = {
    "silver_claims": "build_silver_claims",
    "silver_denials": "build_denials",
    "gold_ar_aging": "build_ar_aging",
    "gold_budget_actuals": "build_budget_actuals",
    "gold_kpi_daily": "build_kpi_daily",
}

READ_ONLY_PACKAGES = ("reports", "metrics", "quality")
QUERIES_WITHOUT_SQL = {
    "approx_claim_percentiles",
    "approx_members_served",
    "mv_describe",
}
QUERIES_REQUIRING_EXTRACTS = {
    "budget_variance_drivers",
    "days_to_payment",
    "late_claim_restatement",
    "network_status_at_service",
    "resubmission_chains",
}


def make_flaky_task(num_failures):
    failures = iter(range(num_failures))

    def run():
        if next(failures, None) is not None:
            raise OSError("source offline")

    return run


def test_new_claims_extract_column_propagates_to_silver(spark, tmp_path):
    location = write_extracts(tmp_path, bronze_providers=[])
    records = make_dataframe(spark, "bronze_claims", [record()]).withColumn(
        "payer", F.lit("plan one")
    )
    records.write.parquet(f"{location}/bronze_claims.parquet")
    assert values(build_silver_claims(spark, location), "payer") == ["plan one"]


def test_rerun_after_failure_matches_clean_run(spark, awkward_data, schema, tmp_path):
    input_dir = shutil.copytree(awkward_data, tmp_path / "inputs")
    (input_dir / "ar_balances.parquet").write_text("deliberately not Parquet")
    with pytest.raises(WorkflowFailedError) as exc_info:
        month_end_workflow(spark, str(input_dir), schema.location)
    assert [
        (outcome.task, outcome.status, outcome.attempts)
        for outcome in exc_info.value.outcomes
    ] == [
        ("bronze_refresh", "failed", 2),
        ("silver_transform", "skipped", 0),
        ("gold_refresh", "skipped", 0),
        ("dashboard_refresh", "skipped", 0),
    ]

    shutil.copy(Path(awkward_data, "ar_balances.parquet"), input_dir)
    trend = month_end_workflow(spark, str(input_dir), schema.location)
    assert_matches_sql(trend, plain_sql("month_end_workflow"), awkward_data)
    assert set(CONTROL_COLUMNS) <= set(schema.table_names())
    assert values(schema.read(RUN_LOG), "status").count("succeeded") == 4


def test_next_monthly_run_preserves_earlier_batches_without_rebuilding_claims(
    spark, schema, tmp_path
):
    input_dir = tmp_path / "inputs"
    write_extracts(
        input_dir,
        **{name: [] for name in SCHEMAS}
        | {"bronze_claims": [record(service_date="2025-05-05")]},
    )
    for month in (6, 7):
        write_extracts(
            input_dir, claim_batch=[record(service_date=f"2025-0{month}-05")]
        )
        trend = month_end_workflow(
            spark,
            str(input_dir),
            schema.location,
            run_time=datetime(2025, month + 1, 1),
        )
    assert [month_start.month for month_start in values(trend, "service_month")] == [
        5,
        6,
        7,
    ]
    assert sorted(values(schema.read("gold_kpi_monthly"), "month")) == [6, 7]
    for table in map(schema.table, ("bronze_claims", "silver_claims")):
        assert table.version().folders[0] == table.version(0).folders[0]


def test_redelivered_claims_extract_preserves_closed_months(spark, schema, tmp_path):
    input_dir = tmp_path / "inputs"
    may_claim = record(service_date="2025-05-05")
    write_extracts(input_dir, **{name: [] for name in SCHEMAS})

    def run_and_get_months(extract, batch, **options):
        write_extracts(input_dir, bronze_claims=extract, claim_batch=batch)
        trend = month_end_workflow(spark, str(input_dir), schema.location, **options)
        return [month_start.month for month_start in values(trend, "service_month")]

    assert run_and_get_months([may_claim], [record(service_date="2025-06-05")]) == [
        5,
        6,
    ]
    updated_extract = [may_claim, record(service_date="2023-04-05")]
    assert run_and_get_months(
        updated_extract, [record(service_date="2025-07-05")], year=2023
    ) == [4, 5, 6, 7]
    for job in (table_detail, update_where, append_month_claims):
        job(spark, str(input_dir), schema.location)
        assert schema.read("bronze_claims").count() == 4
    assert run_and_get_months([may_claim], [], start_over=True) == [5]


def test_reports_are_consistent_after_month_end_close(spark, schema, tmp_path):
    extracts = {
        "bronze_claims": [record("C", service_date="2025-05-05")],
        "claim_batch": [record("C", service_date="2025-06-05", claim_status="DENIED")],
        "ar_balances": [{"ar_id": "A", "claim_id": "C"}],
    }
    input_dir = write_extracts(
        tmp_path / "inputs", **{name: [] for name in SCHEMAS} | extracts
    )
    initial_load(spark, input_dir, schema.location)
    month_end_close(spark, input_dir, schema.location)
    assert values(ds_claims_trend(spark, schema.location), "service_month") == [
        date(2025, 6, 1)
    ]
    assert values(ds_kpi_trend(spark, schema.location), "kpi_date") == [
        date(2025, 6, 5)
    ]
    assert values(Layers(spark, schema.location).balances, "denial_related") == [True]


def test_initial_load_rewrites_only_records_missing_load_timestamp(
    spark, schema, tmp_path
):
    records = [record("timed", load_timestamp=RUN_TIME), record("untimed")]
    input_dir = write_extracts(
        tmp_path / "inputs",
        **{name: [] for name in SCHEMAS} | {"bronze_claims": records},
    )
    initial_load(spark, input_dir, schema.location)
    assert values(schema.table("bronze_claims").read_unshared(1, 0), "claim_id") == [
        "untimed"
    ]


def test_task_respects_retry_limit(schema):
    tasks = [
        Task("flaky", make_flaky_task(1), retries=1),
        Task("broken", make_flaky_task(1)),
        Task("later", make_flaky_task(0)),
    ]
    with pytest.raises(
        WorkflowFailedError, match="broken failed OSError: source offline"
    ):
        run_tasks(schema, tasks, RUN_TIME)
    assert collect_tuples(schema.read(RUN_LOG), "task", "status", "attempts") == [
        ("flaky", "succeeded", 2),
        ("broken", "failed", 1),
        ("later", "skipped", 0),
    ]


def test_task_is_cancelled_on_timeout(spark, schema):
    slow_df = spark.range(10**10, numPartitions=2).agg(F.max(F.xxhash64("id")))
    task = Task(
        "slow", lambda: run_concurrently(spark, [slow_df.collect]), timeout_seconds=0.5
    )
    with pytest.raises(WorkflowFailedError) as exc_info:
        run_tasks(schema, [task], RUN_TIME)
    assert "TimeoutError" in exc_info.value.outcomes[0].error
