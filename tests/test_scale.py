"""Query plan and shuffle checks that ensure the jobs scale to a large cluster."""

import re
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from claimbook.catalog import ENTRY_POINTS
from claimbook.layers.queries import build_silver_claims
from claimbook.metrics import queries as metrics
from claimbook.operators import key_filter
from claimbook.operators.dedupe import latest_per_key_wide, latest_per_key
from claimbook.operators.joins import lookup_join, filter_new_rows
from claimbook.periods import RUN_TIME
from claimbook.plans.queries import (
    initial_load,
    month_end_close,
    month_end_close_restart,
)
from claimbook.reports import queries as reports
from claimbook.scratch import create_scratch_dir, get_checkpoint_dir
from claimbook.streaming.claims import upsert_claims
from tests.support import (
    PAYLOAD_BYTES,
    collect_multiset,
    make_large_records,
    make_dataframe,
    max_rows_per_file,
    settings,
    measure_shuffle_bytes,
    values,
    write_extracts,
)

# Simulate terabyte scale with a few megabytes: disable automatic broadcast joins and lower the skew thresholds.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


def get_physical_plan(df):
    """Return the formatted `explain` output as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_chained_lookup_joins_each_use_skew_join(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000).alias("key")
    facts = spark.range(0, 90_000, numPartitions=8).select(
        key, F.sha1(F.col("id").cast("string")).alias("payload")
    )
    versions = spark.range(10_000).select((F.col("id") % 5_000).alias("key"), "id")
    latest = latest_per_key(versions, ["key"], "id")
    with settings(spark, LARGE_SCALE_SETTINGS):
        joined = lookup_join(
            lookup_join(facts, latest, ["key"]),
            versions.groupBy("key").count(),
            ["key"],
        )
        totals = joined.agg(F.count("id"), F.sum("count"), F.max("payload"))
        assert totals.collect()[0][:2] == (90_000, 180_000)
    assert (
        len(
            re.findall(
                r"^\(\d+\) SortMergeJoin\(skew=true\)",
                get_physical_plan(totals),
                re.MULTILINE,
            )
        )
        == 2
    )


def test_claims_are_deduplicated_before_shuffle(spark, sample_data):
    plan = get_physical_plan(reports.overall_rates(spark, sample_data))
    assert plan.index("row_number(), 1, Partial") < plan.index(
        "Arguments: hashpartitioning"
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_data):
    plan = get_physical_plan(reports.denial_trend(spark, sample_data))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    expected_columns = {
        "claim_id",
        "service_date",
        "billed_amount",
        "claim_status",
        "lob",
        "record_seq",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == expected_columns
    assert "GreaterThan(billed_amount,0.00)" in plan


def test_report_on_loaded_schema_prunes_partitions_and_skips_deduplication(
    spark, sample_data, schema
):
    build_silver_claims(spark, sample_data, schema.location)
    plan = get_physical_plan(reports.denial_trend(spark, schema.location))
    assert re.search(r"PartitionFilters: .*service_month#\d+ >= 2024-01-01", plan)
    assert "row_number" not in plan


def test_reports_after_month_end_close_use_single_scan_without_joins(
    spark, sample_data, schema
):
    initial_load(spark, sample_data, schema.location)
    month_end_close(spark, sample_data, schema.location)
    with settings(spark, LARGE_SCALE_SETTINGS):
        summary_plan, trend_plan = (
            get_physical_plan(report(spark, schema.location))
            for report in (reports.lob_summary, reports.denial_trend)
        )
    assert all(
        "Join" not in plan and plan.count("ReadSchema") == 1
        for plan in (summary_plan, trend_plan)
    )
    assert re.search(r"PartitionFilters: .*service_month#\d+ >= 2024-01-01", trend_plan)


def test_filter_new_rows_shuffles_few_existing_keys_when_overlap_is_small(spark):
    existing = spark.range(500_000)
    batch = spark.range(499_990, 550_000)
    with settings(spark, LARGE_SCALE_SETTINGS):
        count_df = filter_new_rows(batch, existing, "id").agg(F.count("*"))
        assert count_df.collect()[0][0] == 50_000
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)",
        get_physical_plan(count_df),
    )
    assert 50_000 <= sum(map(float, shuffle_row_counts)) < 50_200


@pytest.mark.parametrize("partition_by", [[], ["service_date"]])
def test_merge_shuffles_source_at_most_once_and_skips_unchanged_rows(
    spark, schema, partition_by
):
    table = schema.table("claims")
    source = make_large_records(spark, range(4_900, 5_900), first_seq=10_000)
    table.replace(
        make_large_records(spark, range(5_000)),
        keys=["claim_id"],
        partition_by=partition_by,
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: table.merge(source, sequence="record_seq")
        )
    assert 0 < shuffle_bytes < 1_800 * PAYLOAD_BYTES
    assert sorted(values(table.read(), "record_seq")) == [
        *range(4_900),
        *range(14_900, 15_900),
    ]


def test_single_record_claims_are_shuffled_only_for_month_partitioning(spark, schema):
    records = make_large_records(spark, range(5_000)).union(
        make_large_records(spark, range(100), first_seq=5_000)
    )
    providers = make_dataframe(spark, "bronze_providers", [{"provider_id": "P1"}])
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: upsert_claims(schema, records, providers, RUN_TIME)
        )
        < 7_500 * PAYLOAD_BYTES
    )
    assert sorted(values(schema.read("silver_claims"), "record_seq")) == [
        *range(100, 5_100)
    ]


def test_close_restart_does_not_reshuffle_existing_claims(spark, tmp_path):
    location = write_extracts(
        tmp_path, bronze_members=[], bronze_providers=[{"provider_id": "P1"}]
    )
    make_large_records(spark, range(5_000)).write.parquet(
        f"{location}/bronze_claims.parquet"
    )
    make_large_records(spark, range(4_950, 5_050), first_seq=10_000).write.parquet(
        f"{location}/claim_batch.parquet"
    )

    def run_close_restart():
        row_counts = collect_multiset(
            month_end_close_restart(spark, location), "bronze_rows", "silver_rows"
        )
        assert row_counts == {(5_000, 5_000): 1, (5_100, 5_050): 2}

    assert 0 < measure_shuffle_bytes(spark, run_close_restart) < 7_500 * PAYLOAD_BYTES


def test_close_restart_shuffles_claims_once_without_provider_broadcast(spark, tmp_path):
    location = write_extracts(
        tmp_path, bronze_members=[], bronze_providers=[{"provider_id": "P1"}]
    )
    make_large_records(spark, range(5_000)).write.parquet(
        f"{location}/bronze_claims.parquet"
    )
    make_large_records(spark, range(4_950, 5_050), first_seq=10_000).write.parquet(
        f"{location}/claim_batch.parquet"
    )

    def run_close_restart():
        row_counts = collect_multiset(
            month_end_close_restart(spark, location), "bronze_rows", "silver_rows"
        )
        assert row_counts == {(5_000, 5_000): 1, (5_100, 5_050): 2}

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            0 < measure_shuffle_bytes(spark, run_close_restart) < 7_500 * PAYLOAD_BYTES
        )


def test_claims_for_single_provider_are_written_by_multiple_tasks(spark, schema):
    records = make_large_records(spark, range(1_000)).withColumn(
        "service_date", F.lit("2025-06-15")
    )
    providers = make_dataframe(
        spark, "bronze_providers", [{"provider_id": "P1", "specialty": "Imaging"}]
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        upsert_claims(schema, records, providers, RUN_TIME)
    assert collect_multiset(schema.read("silver_claims"), "specialty") == {
        ("Imaging",): 1_000
    }
    assert max_rows_per_file(schema.read("silver_claims")) <= 500


def test_deduplication_and_merge_are_exact_despite_bitmap_collisions(
    spark, schema, monkeypatch
):
    monkeypatch.setattr(key_filter, "BITMAP_WORDS", 1)
    target = make_dataframe(
        spark, "key long, seq long", [(key, 1) for key in range(300)]
    )
    source = make_dataframe(
        spark, "key long, seq long", [(key, key % 3) for key in range(270, 330)]
    )
    expected = collect_multiset(latest_per_key(target.union(source), ["key"], "seq"))
    assert (
        collect_multiset(latest_per_key_wide(target.union(source), ["key"], "seq"))
        == expected
    )
    table = schema.table("keyed")
    table.replace(target, keys=["key"], partition_by=["seq"])
    assert collect_multiset(table.merge(source, sequence="seq"), "row_change") == {
        ("updated",): 10,
        ("inserted",): 30,
    }
    assert collect_multiset(table.read()) == expected


def test_metric_query_omits_unused_joins(spark, sample_data):
    assert "Join" not in get_physical_plan(
        metrics.mv_recovery_by_state(spark, sample_data)
    )
    assert "claim_denials" not in get_physical_plan(
        metrics.mv_monthly_trend(spark, sample_data)
    )
    assert "bronze_providers" in get_physical_plan(
        metrics.mv_reconcile(spark, sample_data)
    )


def test_reports_avoid_cross_joins_python_udfs_and_forced_broadcasts(spark, empty_data):
    names = [
        name
        for name, entry_point in ENTRY_POINTS.items()
        if entry_point.__module__ in (reports.__name__, metrics.__name__)
    ]
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), ThreadPoolExecutor(max_workers=5) as pool:
        plans = dict(
            zip(
                names,
                pool.map(
                    lambda name: get_physical_plan(
                        ENTRY_POINTS[name](spark, empty_data)
                    ),
                    names,
                ),
            )
        )
    assert [
        name
        for name, plan in plans.items()
        if re.search("NestedLoop|Cartesian|Python|InPandas", plan)
    ] == []
    assert [name for name, plan in plans.items() if "Broadcast" in plan] == []


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    assert create_scratch_dir(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_split_by_keys_has_no_false_negatives_even_with_saturated_bitmap(
    spark, monkeypatch
):
    keys = [None, *range(1000)]
    df, keys_df = (
        make_dataframe(spark, "key long", [(key,) for key in key_values])
        for key_values in (keys, keys[::10])
    )
    for bitmap_words, max_candidates in ((key_filter.BITMAP_WORDS, 102), (1, 1001)):
        monkeypatch.setattr(key_filter, "BITMAP_WORDS", bitmap_words)
        candidates, unmatched = key_filter.split_by_keys(df, keys_df, ["key"])
        assert "SortMergeJoin" not in get_physical_plan(candidates)
        candidates = values(candidates, "key")
        unmatched = values(unmatched, "key")
        assert set(keys[::10]) <= set(candidates) and len(candidates) <= max_candidates
        assert sorted(candidates + unmatched, key=str) == sorted(keys, key=str)


def test_split_by_keys_supports_struct_keys_with_narrower_types(spark):
    df = spark.range(5).select(F.struct("id").alias("key"))
    keys_df = spark.range(3, 4).select(F.struct(F.col("id").cast("int")).alias("key"))
    assert values(key_filter.split_by_keys(df, keys_df, ["key"])[0], "key") == [(3,)]
