"""Sketch-based estimates for dashboards where exact aggregates would require shuffling every claim."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.claims import is_valid_record
from claimbook.layers.silver import with_claim_dates
from claimbook.operators.stacking import union_with_label

# Sketches of 2**14 hashes count exactly up to that size, and with a standard error of 0.8% beyond it.
_SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2_000
_PERCENTILES = (50, 90, 99)


def approx_members_served(records: DataFrame) -> DataFrame:
    """Estimate distinct members and providers in valid records by LOB and month, by LOB, and overall.

    Sketches are built once at the finest grain and merged for the coarser grains. A theta sketch
    retains the smallest hashes, so its estimate is unaffected by row order or duplicates.
    """
    id_cols = {"members": "member_id", "providers": "provider_id"}
    sketches = (
        with_claim_dates(records.where(is_valid_record()))
        .groupBy("lob", "service_month")
        .agg(
            F.count("*").alias("records"),
            *[_sketch(column).alias(name) for name, column in id_cols.items()],
        )
    )
    estimates = [
        F.zeroifnull(F.sum("records")).alias("record_count"),
        *[
            F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(name)
            for name in id_cols
        ],
    ]
    null_lob = F.lit(None).cast("string").alias("lob")
    null_month = F.lit(None).cast("date").alias("service_month")
    grains = {
        "lob_month": sketches.groupBy("lob", "service_month").agg(*estimates),
        "lob": sketches.groupBy("lob").agg(null_month, *estimates),
        "all": sketches.agg(null_lob, null_month, *estimates),
    }
    return union_with_label("grain", grains)


def approx_claim_percentiles(claims: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of billed amount and submission lag by claim type, to show skew that means hide."""
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    metrics = {
        "billed": F.col("billed_amount").cast("double"),
        "lag": F.col("days_to_submit"),
    }
    aggregated = claims.groupBy("claim_type").agg(
        F.count("*").alias("claim_count"),
        F.count("days_to_submit").alias("lag_count"),
        *[
            F.percentile_approx(value, quantiles, _PERCENTILE_ACCURACY).alias(name)
            for name, value in metrics.items()
        ],
    )
    estimates = {
        f"{name}_p{percentile}": F.get(name, index)
        for name in metrics
        for index, percentile in enumerate(_PERCENTILES)
    }
    return aggregated.withColumns(estimates).drop(*metrics)


def _sketch(column: str) -> Column:
    # Theta sketches ignore empty strings, which count as IDs here, so hash the value first.
    return F.theta_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _SKETCH_BITS
    )
