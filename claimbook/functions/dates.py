"""Date string parsing, and date filters that support predicate pushdown."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_US_DATE = r"\A(\d{2})/(\d{2})/(\d{4})\z"


def iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, or return null. A plain cast would also accept `2024` or `2024-1-5 x`."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def iso_or_us_date(text: Column) -> Column:
    """Trim and parse a YYYY-MM-DD or MM/DD/YYYY date, returning null if it is invalid."""
    return iso_date(F.regexp_replace(F.trim(text), _US_DATE, "$3-$1-$2"))


def in_years(column: str, start_year: int, end_year: int | None = None) -> Column:
    """Match dates in a year or inclusive year range. A range predicate allows partition and row group pruning."""
    return F.col(column).between(
        date(start_year, 1, 1), date(end_year or start_year, 12, 31)
    )


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, which is independent of the session time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat(sep=" ")).cast(
        "timestamp_ntz"
    )
