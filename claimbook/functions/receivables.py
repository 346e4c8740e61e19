"""Aging buckets and risk tiers for open balances."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Aging buckets in ascending order of age, each with its inclusive upper bound on days outstanding.
BUCKET_MAX_DAYS = {"0-30": 30, "31-60": 60, "61-90": 90, "91-120": 120}
OLDEST_BUCKET = "120+"
BUCKETS = (*BUCKET_MAX_DAYS, OLDEST_BUCKET)

# Exclusive thresholds: a lower bound for high-value balances, upper bounds for poor and doubtful recovery scores.
HIGH_VALUE = Decimal(10_000)
POOR_SCORE = Decimal("0.20")
DOUBTFUL_SCORE = Decimal("0.50")


def aging_bucket(days_outstanding: Column) -> Column:
    """Return the aging bucket for `days_outstanding`, or null if the input is null."""
    bucket = F.when(days_outstanding > max(BUCKET_MAX_DAYS.values()), OLDEST_BUCKET)
    for label, max_days in BUCKET_MAX_DAYS.items():
        bucket = bucket.when(days_outstanding <= max_days, label)
    return bucket


def bucket_order() -> Column:
    """Return a sort key from 1 (newest bucket) to 5 (oldest), since the labels do not sort by age."""
    return F.array_position(F.lit(list(BUCKETS)), F.col("aging_bucket")).cast("int")


def is_oldest() -> Column:
    """Return whether the balance is in the oldest bucket."""
    return F.col("aging_bucket") == OLDEST_BUCKET


def is_doubtful() -> Column:
    """Return whether the balance is in the two oldest buckets with a recovery score below 0.5 (broadest risk tier)."""
    return F.col("aging_bucket").isin(*BUCKETS[-2:]) & (
        F.col("recovery_score") < DOUBTFUL_SCORE
    )


def is_unlikely_to_recover(max_score: Decimal = POOR_SCORE) -> Column:
    """Return whether the balance is in the oldest bucket with a recovery score below `max_score`."""
    return is_oldest() & (F.col("recovery_score") < max_score)


def is_critical() -> Column:
    """Return whether the balance is both high-value and unlikely to be recovered (narrowest risk tier)."""
    return is_unlikely_to_recover() & (F.col("balance_amount") > HIGH_VALUE)


def expected_collection() -> Column:
    """Return the expected collection amount: the balance weighted by its recovery score."""
    return F.col("balance_amount") * F.col("recovery_score")


def expected_writeoff() -> Column:
    """Return the expected write-off amount: the balance weighted by one minus its recovery score."""
    return F.col("balance_amount") * (1 - F.col("recovery_score"))
