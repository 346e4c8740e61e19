"""Predicates and aggregates on claim rows. Denial and collection rate denominators include pending claims."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimbook.functions.exact import percent

PAID = "PAID"
DENIED = "DENIED"
PENDING = "PENDING"


def has_status(status: str) -> Column:
    """Return whether the claim's status is exactly `status`."""
    return F.col("claim_status") == status


def has_invalid_amount() -> Column:
    """Return whether the billed amount is null, zero or negative."""
    return F.col("billed_amount").isNull() | (F.col("billed_amount") <= 0)


def is_valid_record() -> Column:
    """Return whether a raw record has a non-null claim ID and a positive billed amount."""
    return F.col("claim_id").isNotNull() & ~has_invalid_amount()


def count_status(status: str) -> Column:
    """Aggregate: count the claims with the given status."""
    return F.count_if(has_status(status))


def denial_rate_pct(places: int = 2) -> Column:
    """Aggregate: return denied claims as a percentage of all claims."""
    return percent(count_status(DENIED), F.count("*"), places)


def collection_rate_pct(places: int = 2) -> Column:
    """Aggregate: return the paid amount as a percentage of the billed amount."""
    return percent(F.sum("paid_amount"), F.sum("billed_amount"), places)
