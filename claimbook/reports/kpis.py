"""Seven-day rolling KPIs.

The input has one row per day, so the unpartitioned window stays small regardless of claim volume.
Stored rates are doubles rounded to a few decimal places, so casting them back to decimals is exact.
"""

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimbook.functions.exact import decimals_to_doubles, percent, ratio
from claimbook.functions.series import moving_mean, trailing_window

ROLLING_DAYS = 7

# Finance's target collection rate, and the threshold below which an alert is raised.
COLLECTION_TARGET = Decimal("0.90")
COLLECTION_ALERT = Decimal("0.88")

_EXACT_DECIMAL_TYPE = "decimal(24,4)"

# Any mean of up to ROLLING_DAYS rates becomes an exact decimal when multiplied by this.
_COMMON_DENOMINATOR = math.lcm(*range(1, ROLLING_DAYS + 1))


def with_rolling_means(kpis: DataFrame) -> DataFrame:
    """Add seven-day rolling means of denial rate, collection rate and days in AR."""
    window = _rolling_window()
    decimal_cols = {
        name: F.col(name).cast(_EXACT_DECIMAL_TYPE)
        for name in ("denial_rate", "collection_rate", "avg_days_in_ar")
    }
    return kpis.withColumns(
        {
            "rolling_7d_denial_rate": moving_mean(
                decimal_cols["denial_rate"], window, 4
            ),
            "rolling_7d_collection_rate": moving_mean(
                decimal_cols["collection_rate"], window, 4
            ),
            "rolling_7d_days_in_ar": moving_mean(
                decimal_cols["avg_days_in_ar"], window, 1
            ),
        }
    )


def kpi_rolling(kpis: DataFrame) -> DataFrame:
    """Return daily denial and collection rates with their rolling means."""
    report = with_rolling_means(kpis).select(
        "kpi_date",
        F.col("denial_rate").alias("daily_denial_rate"),
        F.col("collection_rate").alias("daily_collection_rate"),
        "rolling_7d_denial_rate",
        "rolling_7d_collection_rate",
        "avg_days_in_ar",
    )
    return decimals_to_doubles(report).orderBy("kpi_date")


def kpi_monthly_status(
    daily_rates: DataFrame, threshold: Decimal = COLLECTION_ALERT
) -> DataFrame:
    """Classify months by whether the rolling collection rate was below `threshold` on average, on any day, or never."""
    month_mean = ratio("rolling_sum", "rolling_weight", 4)
    status = (
        F.when(month_mean < threshold, "below")
        .when(F.col("days_below") > 0, "dipped")
        .otherwise("ok")
    )
    report = _rolling_rate_by_month(daily_rates, threshold).select(
        "month",
        percent("rolling_sum", "rolling_weight").alias("avg_rolling_cr_pct"),
        percent("rolling_min", F.lit(_COMMON_DENOMINATOR)).alias("worst_day_pct"),
        F.col("days_below").alias("days_below_threshold"),
        status.alias("status"),
    )
    return decimals_to_doubles(report).orderBy("month")


def kpi_breach_months(
    daily_rates: DataFrame, threshold: Decimal = COLLECTION_ALERT
) -> DataFrame:
    """Return months whose unrounded mean rolling collection rate is below `threshold`, with min and max daily rates."""
    # Scale to integers, which cast to double losslessly, so the division is the only source of rounding error.
    numerator, denominator = (
        (F.col(name) * 10_000).cast("double")
        for name in ("rolling_sum", "rolling_weight")
    )
    return (
        _rolling_rate_by_month(daily_rates, threshold)
        .where(F.col("rolling_sum") < F.col("rolling_weight") * threshold)
        .select(
            "month",
            (numerator / denominator).alias("avg_rolling_collection_rate"),
            "min_daily_rate",
            "max_daily_rate",
        )
        .orderBy("month")
    )


def _rolling_window() -> WindowSpec:
    return trailing_window(Window.orderBy("kpi_date"), ROLLING_DAYS)


def _rolling_rate_by_month(daily_rates: DataFrame, threshold: Decimal) -> DataFrame:
    """Aggregate the unrounded rolling collection rate by month, scaled by `_COMMON_DENOMINATOR`."""
    rate = F.col("collection_rate").cast(_EXACT_DECIMAL_TYPE)
    window = _rolling_window()
    multiplier = F.try_divide(
        F.lit(_COMMON_DENOMINATOR), F.count(rate).over(window)
    ).cast("int")
    return (
        daily_rates.withColumn("rolling", F.sum(rate).over(window) * multiplier)
        .groupBy(F.trunc("kpi_date", "month").alias("month"))
        .agg(
            F.sum("rolling").alias("rolling_sum"),
            (F.count("rolling") * _COMMON_DENOMINATOR).alias("rolling_weight"),
            F.min("rolling").alias("rolling_min"),
            F.count_if(F.col("rolling") < threshold * _COMMON_DENOMINATOR).alias(
                "days_below"
            ),
            F.min("collection_rate").alias("min_daily_rate"),
            F.max("collection_rate").alias("max_daily_rate"),
        )
    )
