"""Exact decimal division and rounding that match manual finance calculations.

Monetary amounts stay decimal until the final report, so results do not depend on Spark's summation order.
The arithmetic functions round the exact value once, half away from zero, and return null on division by zero.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StructField, StructType

# Fits sums of amount * score, with headroom to shift by seven decimal places without losing precision.
_OPERAND_TYPE = "decimal(30,6)"


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def ratio(
    numerator: Column | str, denominator: Column | str, places: int, scale: int = 1
) -> Column:
    """Return `scale * numerator / denominator` as a decimal rounded to `places` decimal places.

    Spark rounds a decimal quotient to as few as six places, so rounding it again can cause a double-rounding
    error. Truncating the quotient to `places + 1` places preserves the digit needed to round correctly.
    """
    divisor = _to_column(denominator).cast(_OPERAND_TYPE)
    dividend = _to_column(numerator).cast(_OPERAND_TYPE) * (scale * 10 ** (places + 1))
    quotient = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor).cast(
        "decimal(30,0)"
    )
    return (quotient * F.lit(Decimal(1).scaleb(-places - 1))).cast(
        f"decimal({24 + places},{places})"
    )


def percent(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Return `numerator` as a percentage of `denominator`."""
    return ratio(numerator, denominator, places, scale=100)


def mean(column: Column | str, places: int) -> Column:
    """Aggregate: return the mean of the non-null values."""
    return ratio(F.sum(column), F.count(column), places)


def total(column: Column | str, places: int = 0) -> Column:
    """Aggregate: return the sum of the non-null values, rounded to whole dollars by default."""
    return F.round(F.sum(column), places)


def decimals_to_doubles(report: DataFrame) -> DataFrame:
    """Cast a final report's decimal columns to doubles, which charts and spreadsheets expect."""
    fields = [
        (
            StructField(field.name, DoubleType())
            if isinstance(field.dataType, DecimalType)
            else field
        )
        for field in report.schema
    ]
    return report.to(StructType(fields))
