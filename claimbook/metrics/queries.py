"""Entry points that run standard finance queries against the built-in metric views over the data at `location`."""

from datetime import date
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.functions.exact import decimals_to_doubles, percent, total
from claimbook.functions.filters import Selection, at_least, between, not_null, one_of
from claimbook.functions.receivables import (
    HIGH_VALUE,
    OLDEST_BUCKET,
    bucket_order,
    expected_collection,
)
from claimbook.layers.access import Layers
from claimbook.metrics.definition import Dimension, ViewDefinition
from claimbook.metrics.registry import BUILT_IN_VIEWS, MetricRegistry
from claimbook.metrics.view import MetricView
from claimbook.operators.stacking import union_all
from claimbook.periods import AS_OF, REPORT_START, REPORT_YEAR, month_start
from claimbook.serving import Caller

# Finance KPI targets as (view, measure, direction, threshold).
TARGETS = (
    ("claims", "denial_rate", "below", 6),
    ("claims", "collection_rate", "above", 90),
    ("finance", "avg_days_in_ar", "below", 40),
    ("finance", "appeal_approval_rate", "above", 35),
)

HIGH_VALUE_RISK = Dimension(
    "is_high_value_risk",
    f"(source.balance_amount > {HIGH_VALUE} AND source.aging_bucket = '{OLDEST_BUCKET}') IS TRUE",
    "A large balance in the oldest bucket.",
    "boolean",
)

MEASURES_BY_PLAN_TYPE = """
SELECT finance.lob, member.plan_type, {measures}
FROM mv_finance AS finance
LEFT JOIN bronze_members AS member ON member.member_id = finance.source.member_id
GROUP BY finance.lob, member.plan_type
ORDER BY denial_rate DESC NULLS LAST
"""


def metric_view(spark: SparkSession, location: str) -> DataFrame:
    """Register the finance view from its YAML file and return one row per open balance with all dimensions."""
    view = MetricRegistry(spark, location).register(ViewDefinition.built_in("finance"))
    value_columns = ["balance_amount", "recovery_score"]
    return view.rows("ar_id", *value_columns).select(
        "ar_id", *view.dimension_names, *value_columns
    )


def metric_query(spark: SparkSession, location: str) -> DataFrame:
    """Return the finance view's built-in measures, overall and by each built-in dimension."""
    built_in = BUILT_IN_VIEWS["finance"]
    dimensions, measures = (
        [field.name for field in fields]
        for fields in (built_in.dimensions, built_in.measures)
    )
    return decimals_to_doubles(
        _finance_view(spark, location).query_each(dimensions, measures)
    )


def mv_sql(spark: SparkSession, location: str) -> DataFrame:
    """Return the built-in measures by line of business and plan type, using SQL because the view lacks plan type."""
    registered = {
        measure.name: measure
        for measure in _finance_view(spark, location).definition.measures
    }
    measures = ", ".join(
        f"{registered[field.name].sql} AS {field.name}"
        for field in BUILT_IN_VIEWS["finance"].measures
    )
    return decimals_to_doubles(
        Caller(spark, location).sql(MEASURES_BY_PLAN_TYPE.format(measures=measures))
    )


def mv_describe(spark: SparkSession, location: str) -> DataFrame:
    """Describe every dimension and measure of the finance view, including the high-value risk flag."""
    return _finance_view_with_risk_flag(spark, location).describe()


def mv_join_fan_out(spark: SparkSession, location: str) -> DataFrame:
    """Check each join of the finance view for fan-out that would duplicate balances."""
    return _finance_view(spark, location).join_fan_out()


def mv_by_lob(spark: SparkSession, location: str) -> DataFrame:
    """Return denial rate, collection rate and open balances by line of business, highest denial rate first."""
    result_df = _query_view(
        _finance_view(spark, location),
        ["lob"],
        denial_rate_pct="denial_rate",
        collection_rate_pct="collection_rate",
        ar_balance="total_ar_balance",
        open_ar_records="record_count",
    )
    return decimals_to_doubles(result_df).orderBy(F.desc("denial_rate_pct"), "lob")


def mv_aging_recovery(
    spark: SparkSession, location: str, where: Selection | None = None
) -> DataFrame:
    """Return balance, age and recovery rate by aging bucket and line of business for the weekly AR review."""
    result_df = _query_view(
        _finance_view(spark, location),
        ["aging_bucket", "lob"],
        where,
        records="record_count",
        balance="total_ar_balance",
        avg_days="avg_days_in_ar",
        recovery_probability="avg_recovery_score",
        expected_collectible="net_recoverable_amount",
    ).withColumn("recovery_rate_pct", percent("expected_collectible", "balance"))
    return decimals_to_doubles(result_df).orderBy(
        bucket_order().asc_nulls_last(), "lob"
    )


def mv_recovery_by_bucket(spark: SparkSession, location: str) -> DataFrame:
    """Return expected collections as a percentage of the open balance by aging bucket and line of business."""
    result_df = _query_view(
        _finance_view(spark, location),
        ["aging_bucket", "lob"],
        expected_collections="net_recoverable_amount",
        total_ar="total_ar_balance",
    ).withColumn("recovery_rate_pct", percent("expected_collections", "total_ar"))
    return decimals_to_doubles(result_df).orderBy("aging_bucket", "lob")


def mv_balance_lookup(
    spark: SparkSession, location: str, lob: str = "MA", bucket: str = "0-30"
) -> DataFrame:
    """Return the open balance for one line of business and aging bucket."""
    filters = {"lob": one_of(lob), "aging_bucket": one_of(bucket)}
    return decimals_to_doubles(
        _finance_view(spark, location).query(
            list(filters), ["total_ar_balance"], filters
        )
    )


def mv_appeals(spark: SparkSession, location: str) -> DataFrame:
    """Return open balances and appeal outcomes by denial category."""
    result_df = _query_view(
        _finance_view(spark, location),
        ["denial_category", "carc_code"],
        {"denial_category": not_null()},
        ar_records="record_count",
        denial_rate_pct="denial_rate",
        pct_appealed="appeal_rate",
        pct_appeals_won="appeal_approval_rate",
        balance_at_risk="total_ar_balance",
    )
    return decimals_to_doubles(result_df).orderBy(
        F.desc("balance_at_risk"), "denial_category"
    )


def mv_monthly_trend(
    spark: SparkSession, location: str, since: date = REPORT_START
) -> DataFrame:
    """Return denial rate, collection rate and open balances by service month."""
    result_df = _query_view(
        _finance_view(spark, location),
        ["service_month"],
        {"service_month": at_least(since)},
        denial_rate_pct="denial_rate",
        collection_rate_pct="collection_rate",
        ar_balance="total_ar_balance",
        open_claims="record_count",
    )
    return decimals_to_doubles(result_df).orderBy("service_month")


def mv_recovery_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Return open balance, recoverable amount and recovery rate by state, largest recoverable amount first."""
    result_df = (
        _finance_view(spark, location)
        .query(["state"], ["total_ar_balance", "net_recoverable_amount"])
        .withColumn(
            "recovery_pct", percent("net_recoverable_amount", "total_ar_balance", 1)
        )
    )
    return decimals_to_doubles(result_df).orderBy(
        F.desc("net_recoverable_amount"), "state"
    )


def mv_high_value_risk(spark: SparkSession, location: str) -> DataFrame:
    """Group open balances by an added finance view dimension that flags large balances in the oldest bucket."""
    view = _finance_view_with_risk_flag(spark, location)
    return decimals_to_doubles(
        view.query([HIGH_VALUE_RISK.name], ["record_count", "total_ar_balance"])
    )


def mv_reconcile(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each aging bucket's recoverable amount from the fully joined view against a direct aggregation."""
    view_df = _finance_view(spark, location).query(
        ["aging_bucket"], ["net_recoverable_amount"], all_joins=True
    )
    balances_df = Layers(spark, location).balances
    direct_df = balances_df.groupBy("aging_bucket").agg(
        total(expected_collection(), 2).alias("direct_amount")
    )
    view_amount = F.max("net_recoverable_amount")
    direct_amount = F.max("direct_amount")
    result_df = (
        view_df.unionByName(direct_df, allowMissingColumns=True)
        .groupBy("aging_bucket")
        .agg(
            view_amount.alias("metric_view_recoverable"),
            direct_amount.alias("manual_calculation"),
            view_amount.eqNullSafe(direct_amount).alias("reconciled"),
        )
    )
    return decimals_to_doubles(result_df).orderBy(bucket_order())


def mv_state_lob_year(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return rates and open balances for one service year by state and line of business, largest balance first."""
    result_df = _query_view(
        _finance_view(spark, location),
        ["state", "lob"],
        {"service_year": one_of(year)},
        denial_rate_pct="denial_rate",
        collection_rate_pct="collection_rate",
        total_ar_balance="total_ar_balance",
        avg_recovery_score="avg_recovery_score",
        claim_count="record_count",
    )
    return decimals_to_doubles(result_df).orderBy(
        F.desc("total_ar_balance"), "state", "lob"
    )


def mv_aging_trend(
    spark: SparkSession, location: str, lob: str = "MA", since: date = REPORT_START
) -> DataFrame:
    """Return twelve months of open balances for one line of business by service month and aging bucket."""
    where = {
        "lob": one_of(lob),
        "service_month": between(since, month_start(since, 11)),
    }
    result_df = _finance_view(spark, location).query(
        ["service_month", "aging_bucket"], ["record_count", "total_ar_balance"], where
    )
    return decimals_to_doubles(result_df).orderBy("service_month", bucket_order())


def mv_category_by_state(
    spark: SparkSession,
    location: str,
    category: str = "prior_auth",
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Return each state's denials in one category as a percentage of all its claims for the service year."""
    view = MetricRegistry(spark, location).view("claims")
    df = view.query(
        ["state", "denial_category"],
        ["claim_count", "denied_claims"],
        {"service_year": one_of(year)},
    )
    category_denials = F.sum(
        F.when(F.col("denial_category") == category, F.col("denied_claims")).otherwise(
            0
        )
    )
    result_df = df.groupBy("state").agg(
        F.sum("claim_count").alias("total_claims"),
        category_denials.alias("category_denials"),
        percent(category_denials, F.sum("claim_count")).alias("denial_rate_pct"),
    )
    return decimals_to_doubles(result_df).orderBy(F.desc("denial_rate_pct"), "state")


def mv_compare_lobs(
    spark: SparkSession,
    location: str,
    lob: str = "MA",
    other_lob: str = "MCD",
    as_of: date = AS_OF,
) -> DataFrame:
    """Compare monthly collection rates for two lines of business, across all claims in the prior twelve months."""
    where = {
        "lob": one_of(lob, other_lob),
        "service_month": between(month_start(as_of, -12), month_start(as_of, -1)),
    }
    df = (
        MetricRegistry(spark, location)
        .view("claims")
        .query(["service_month", "lob"], ["collection_rate"], where)
    )
    rate, other_rate = (
        F.max(F.when(F.col("lob") == code, F.col("collection_rate")))
        for code in (lob, other_lob)
    )
    result_df = df.groupBy("service_month").agg(
        rate.alias(f"{lob.lower()}_collection_rate"),
        other_rate.alias(f"{other_lob.lower()}_collection_rate"),
        (rate - other_rate).alias("gap_ppts"),
    )
    return decimals_to_doubles(result_df).orderBy("service_month")


def mv_target_status(spark: SparkSession, location: str) -> DataFrame:
    """Check each line of business against the targets for denials, collections, days in AR and appeals."""
    registry = MetricRegistry(spark, location)
    status_dfs = []
    for view, targets in groupby(TARGETS, key=itemgetter(0)):
        checks = {
            measure: _compare_to_target(measure, direction, target)
            for _, measure, direction, target in targets
        }
        measures_df = registry.view(view).query(["lob"], list(checks))
        status_dfs.append(
            measures_df.select("lob", F.inline(F.array(*checks.values())))
        )
    return union_all(status_dfs).orderBy("lob", "measure")


def _compare_to_target(measure: str, direction: str, target: int) -> Column:
    value = F.col(measure)
    return F.struct(
        F.lit(measure).alias("measure"),
        value.cast("double").alias("value"),
        F.lit(f"{direction} {target}").alias("target"),
        (value < target if direction == "below" else value > target).alias("is_met"),
    )


def _finance_view(spark: SparkSession, location: str) -> MetricView:
    return MetricRegistry(spark, location).view("finance")


def _finance_view_with_risk_flag(spark: SparkSession, location: str) -> MetricView:
    registry = MetricRegistry(spark, location)
    return registry.register(
        registry.view("finance").definition.extended(dimensions=[HIGH_VALUE_RISK])
    )


def _query_view(
    view: MetricView,
    dimensions: list[str],
    where: Selection | None = None,
    **aliases: str,
) -> DataFrame:
    """Query the view for the measures in `aliases`, which maps output column names to measure names."""
    return view.query(dimensions, list(aliases.values()), where).toDF(
        *dimensions, *aliases
    )
