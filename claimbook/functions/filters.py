"""Single-column filter predicates for dashboards and metric views. Null values never match."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column

Filter = Callable[[Column], Column]
Selection = Mapping[str, Filter]


def one_of(*values: object) -> Filter:
    """Return a filter matching any of the given values."""
    return lambda column: column.isin(*values)


def between(lower_bound: object, upper_bound: object) -> Filter:
    """Return a filter matching values between the bounds, inclusive."""
    return lambda column: column.between(lower_bound, upper_bound)


def at_least(lower_bound: object) -> Filter:
    """Return a filter matching values greater than or equal to `lower_bound`."""
    return lambda column: column >= lower_bound


def not_null() -> Filter:
    """Return a filter matching non-null values."""
    return lambda column: column.isNotNull()
