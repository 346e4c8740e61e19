"""Window functions for daily and monthly time series.

Inputs are pre-aggregated to one row per day or month, so partition size is bounded by the date range. Frames
are row-based rather than date-based, so they extend across gaps in the series.
"""

from decimal import Decimal

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from claimbook.functions.exact import ratio


def trailing_window(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return a window frame covering the current row and up to `num_rows - 1` preceding rows."""
    return window.rowsBetween(1 - num_rows, Window.currentRow)


def moving_mean(column: Column | str, window: WindowSpec, places: int) -> Column:
    """Return the exactly rounded mean of the non-null values in the window frame."""
    return ratio(F.sum(column).over(window), F.count(column).over(window), places)


def label_by_threshold(
    value: Column, threshold: Decimal | int, above: str, below: str, within: str
) -> Column:
    """Label a value as above `threshold`, below `-threshold`, or within; boundary values and nulls are within."""
    return (
        F.when(value > threshold, above)
        .when(value < -threshold, below)
        .otherwise(within)
    )
