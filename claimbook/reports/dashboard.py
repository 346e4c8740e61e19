"""The five finance dashboard datasets and their cross-filters."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.functions.claims import (
    DENIED,
    PAID,
    collection_rate_pct,
    count_status,
    denial_rate_pct,
)
from claimbook.functions.exact import decimals_to_doubles, mean, percent, total
from claimbook.functions.filters import Selection
from claimbook.functions.receivables import bucket_order
from claimbook.layers.access import Layers
from claimbook.operators.stacking import union_with_label
from claimbook.periods import REPORT_START, REPORT_YEAR
from claimbook.reports.budget import budget_variance_status
from claimbook.reports.denials import DENIAL_REASON_COLUMNS, denial_totals
from claimbook.reports.kpis import (
    COLLECTION_ALERT,
    COLLECTION_TARGET,
    with_rolling_means,
)

# The column summed to produce each dataset's control total.
CONTROL_COLUMNS = {
    "ds_claims_trend": "total_claims",
    "ds_ar_aging": "record_count",
    "ds_budget_variance": "actuals",
    "ds_denial_breakdown": "denial_count",
    "ds_kpi_trend": "claims_received",
}


def claims_trend(claims: DataFrame, since: date = REPORT_START) -> DataFrame:
    """Aggregate claim counts, amounts, and denial and collection rates by month and line of business."""
    dataset = (
        claims.where(F.col("service_month") >= since)
        .groupBy("service_month", "lob")
        .agg(
            F.count("*").alias("total_claims"),
            count_status(DENIED).alias("denied_claims"),
            count_status(PAID).alias("paid_claims"),
            total("billed_amount").alias("total_billed"),
            total("paid_amount").alias("total_collected"),
            denial_rate_pct().alias("denial_rate_pct"),
            collection_rate_pct().alias("collection_rate_pct"),
        )
    )
    return decimals_to_doubles(dataset).orderBy("service_month", "lob")


def ar_aging(balances: DataFrame) -> DataFrame:
    """Break down each line of business's open balance by aging bucket. Percentages use unrounded sums."""
    lob_total = F.sum("total_balance").over(Window.partitionBy("lob"))
    dataset = (
        balances.groupBy("aging_bucket", "lob")
        .agg(
            F.count("*").alias("record_count"),
            F.sum("balance_amount").alias("total_balance"),
            mean("recovery_score", 4).alias("avg_recovery_score"),
            mean("days_outstanding", 1).alias("avg_days_outstanding"),
        )
        .withColumn("pct_of_lob_total", percent("total_balance", lob_total))
        .withColumns(
            {"total_balance": F.round("total_balance"), "bucket_sort": bucket_order()}
        )
    )
    return decimals_to_doubles(dataset).orderBy("bucket_sort", "lob")


def budget_variance(budget: DataFrame, year: int | None = None) -> DataFrame:
    """Compare monthly budget to actuals by department, for all years if `year` is None."""
    return budget_variance_status(budget, year).orderBy("department", "period")


def denial_breakdown(denials: DataFrame) -> DataFrame:
    """Aggregate denials and appeal outcomes by reason, line of business and state, most frequent first."""
    dataset = denial_totals(denials, [*DENIAL_REASON_COLUMNS, "lob", "state"]).drop(
        "appeal_rate_pct"
    )
    return dataset.orderBy(F.desc("denial_count"), "denial_category", "lob", "state")


def kpi_trend(
    kpis: DataFrame,
    target: Decimal = COLLECTION_TARGET,
    alert: Decimal = COLLECTION_ALERT,
) -> DataFrame:
    """Return daily KPIs with rolling means, classifying each day by the collection target and alert thresholds."""
    rate = F.col("rolling_7d_collection_rate")
    band = (
        F.when(rate < alert, "alert")
        .when(rate < target, "below_target")
        .when(rate >= target, "on_target")
    )
    return decimals_to_doubles(
        with_rolling_means(kpis).withColumn("collection_band", band)
    ).orderBy("kpi_date")


def datasets(layers: Layers, year: int = REPORT_YEAR) -> dict[str, DataFrame]:
    """Build all five datasets, keyed by name. The claims trend starts in `year`; the budget covers only that year."""
    layers = layers.reusing_claims(
        "service_date_dt",
        "service_month",
        "lob",
        "claim_status",
        "billed_amount",
        "paid_amount",
    )
    return {
        "ds_claims_trend": claims_trend(layers.claims, date(year, 1, 1)),
        "ds_ar_aging": ar_aging(layers.balances),
        "ds_budget_variance": budget_variance(layers.budget, year),
        "ds_denial_breakdown": denial_breakdown(layers.coded_denials),
        "ds_kpi_trend": kpi_trend(layers.kpi_daily),
    }


def apply_cross_filter(
    datasets_by_name: Mapping[str, DataFrame], selection: Selection
) -> dict[str, DataFrame]:
    """Apply each filter to the datasets that have its column. Percentages and rolling values are not recomputed."""
    return {
        name: dataset.where(_filter_condition(dataset, selection))
        for name, dataset in datasets_by_name.items()
    }


def summarize_cross_filter(
    datasets_by_name: Mapping[str, DataFrame], selection: Selection
) -> DataFrame:
    """Summarize `apply_cross_filter` per dataset: filter count, rows before and after, and filtered control total."""
    summaries = {}
    for name, dataset in datasets_by_name.items():
        condition = _filter_condition(dataset, selection)
        summaries[name] = dataset.agg(
            F.lit(len(selection.keys() & set(dataset.columns))).alias(
                "filters_applied"
            ),
            F.count("*").alias("rows_before"),
            F.count_if(condition).alias("rows_after"),
            _sum_as_long(F.when(condition, F.col(CONTROL_COLUMNS[name]))).alias(
                "total_after"
            ),
        )
    return union_with_label("dataset", summaries)


def control_totals(datasets_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dataset's row count and the sum of its control column."""
    totals = {
        name: dataset.agg(
            F.count("*").alias("row_count"),
            _sum_as_long(F.col(CONTROL_COLUMNS[name])).alias("control_total"),
        )
        for name, dataset in datasets_by_name.items()
    }
    return union_with_label("dataset", totals)


def _filter_condition(dataset: DataFrame, selection: Selection) -> Column:
    condition = F.lit(True)
    for column, predicate in selection.items():
        if column in dataset.columns:
            condition &= predicate(F.col(column))
    return condition


def _sum_as_long(value: Column) -> Column:
    return F.zeroifnull(F.sum(value.cast("long")))
