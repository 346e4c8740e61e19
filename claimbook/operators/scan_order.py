"""Row numbering for text files that are read in splits by multiple tasks.

Input rows must still be in scan order and include their file's `path` and their `split_start` offset in that file.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimbook.operators.joins import lookup_join
from claimbook.scratch import stage_as_parquet

_SPLIT_KEYS = ["path", "split_start"]


def number_within_splits(df: DataFrame, name: str) -> DataFrame:
    """Number the rows of each split, starting at 1."""
    row_number = F.row_number().over(
        Window.partitionBy(_SPLIT_KEYS).orderBy("_scan_order")
    )
    return df.withColumn("_scan_order", F.monotonically_increasing_id()).select(
        *df.columns, row_number.alias(name)
    )


def number_within_files(df: DataFrame, name: str) -> DataFrame:
    """Number the rows of each file, starting at 1.

    Each split is numbered independently and offset by the row counts of the preceding splits, so no task has to
    process a whole file.
    """
    numbered = stage_as_parquet(number_within_splits(df, name))
    window = (
        Window.partitionBy("path")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        numbered.groupBy(_SPLIT_KEYS)
        .count()
        .select(*_SPLIT_KEYS, F.sum("count").over(window).alias("_offset"))
    )
    return lookup_join(numbered, offsets, _SPLIT_KEYS).select(
        *df.columns, (F.col(name) + F.zeroifnull("_offset")).alias(name)
    )
