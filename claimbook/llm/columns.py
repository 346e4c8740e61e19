"""Column expressions and projections shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(column: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(column, F.lit(""))


def to_valid_utf8(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(column))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimizer may inline a regular projection into a downstream filter or array lambda, which could re-split
    the whole text for every element. Generator output is never inlined this way.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
        ),
    )


def nest_document(documents: DataFrame) -> DataFrame:
    """Nest all columns in a `document` struct to avoid name collisions with intermediate columns."""
    return documents.select(F.struct("*").alias("document"))


def unnest_document(df: DataFrame, text: Column | None = None) -> DataFrame:
    """Restore the original columns from the `document` struct, optionally replacing `text`."""
    document = (
        F.col("document") if text is None else F.col("document").withField("text", text)
    )
    return df.select(document.alias("document")).select("document.*")
