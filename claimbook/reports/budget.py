"""Budget vs. actuals reports by department."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimbook.functions.exact import decimals_to_doubles, mean, percent, total
from claimbook.functions.series import label_by_threshold
from claimbook.periods import REPORT_YEAR

# A month is on track if spending is within this percentage of its budget, in either direction.
TOLERANCE_PCT = 5


def budget_variance_status(
    budget: DataFrame, year: int | None = None, tolerance_pct: int = TOLERANCE_PCT
) -> DataFrame:
    """Label each department's monthly spending as over budget, under budget or on track.

    Covers all years unless `year` is given. Within each month, the largest absolute variance percentage comes first.
    """
    months = budget if year is None else budget.where(F.col("year") == year)
    report = months.select(
        "department",
        "year",
        "period",
        "month",
        F.round("budget_amount").alias("budget"),
        F.round("actual_amount").alias("actuals"),
        F.round("variance_amount").alias("variance"),
        "variance_pct",
        label_by_threshold(
            F.col("variance_pct"),
            tolerance_pct,
            "Over Budget",
            "Under Budget",
            "On Track",
        ).alias("budget_status"),
    )
    return decimals_to_doubles(report).orderBy(
        "year", "month", F.abs("variance_pct").desc(), "department"
    )


def budget_ytd(budget: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return the year's budget, actuals and variance per department, largest absolute variance percentage first."""
    report = (
        budget.where(F.col("year") == year)
        .groupBy("department")
        .agg(
            total("budget_amount").alias("ytd_budget"),
            total("actual_amount").alias("ytd_actuals"),
            total("variance_amount").alias("ytd_variance"),
            percent(F.sum("variance_amount"), F.sum("budget_amount")).alias(
                "ytd_variance_pct"
            ),
        )
    )
    return decimals_to_doubles(report).orderBy(
        F.abs("ytd_variance_pct").desc(), "department"
    )


def budget_chronic_overspend(
    budget: DataFrame,
    year: int = REPORT_YEAR,
    tolerance_pct: int = TOLERANCE_PCT,
    min_months: int = 3,
) -> DataFrame:
    """Return departments that were over budget in at least `min_months` months of the year, consecutive or not."""
    report = (
        budget.where(F.col("year") == year)
        .groupBy("department")
        .agg(
            F.count("*").alias("months_tracked"),
            F.count_if(F.col("variance_pct") > tolerance_pct).alias(
                "months_over_budget"
            ),
            mean(F.col("variance_pct").cast("decimal(24,2)"), 2).alias(
                "avg_variance_pct"
            ),
            F.max("variance_pct").alias("worst_month_variance_pct"),
        )
        .where(F.col("months_over_budget") >= min_months)
    )
    return decimals_to_doubles(report).orderBy(
        F.desc("months_over_budget"), F.desc("avg_variance_pct"), "department"
    )


def budget_variance_drivers(
    entries: DataFrame, year: int = REPORT_YEAR, top_n: int = 5
) -> DataFrame:
    """Return each department's `top_n` cost centers by overspend for the year, from ledger entries by cost center.

    Spark keeps only each task's top rows before the shuffle, so a large department does not cause skew.
    """
    rank_window = Window.partitionBy("department").orderBy(
        F.desc("overspend"), F.asc_nulls_last("cost_center_id")
    )
    report = (
        entries.where(F.col("year") == year)
        .groupBy("department", "cost_center_id")
        .agg(F.sum("budget").alias("budget"), F.sum("actual").alias("actuals"))
        .withColumn("overspend", F.col("actuals") - F.col("budget"))
        .where(F.col("overspend") > 0)
        .withColumn("rank_in_department", F.row_number().over(rank_window))
        .where(F.col("rank_in_department") <= top_n)
    )
    return decimals_to_doubles(report).orderBy("department", "rank_in_department")
