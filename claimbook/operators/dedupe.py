"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimbook.operators.key_filter import split_by_keys


def latest_per_key(df: DataFrame, keys: Sequence[str], sequence: str) -> DataFrame:
    """Keep the row with the highest `sequence` for each key. Tied rows must be exact duplicates.

    Spark applies the `row_number` filter before and after the shuffle, so each task emits one row per key,
    even for skewed keys.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc(sequence))
    return (
        df.withColumn("_recency", F.row_number().over(window))
        .where("_recency = 1")
        .drop("_recency")
    )


def latest_per_key_wide(df: DataFrame, keys: Sequence[str], sequence: str) -> DataFrame:
    """Like `latest_per_key`, but count the keys first so that rows with a unique key can skip the shuffle.

    This costs two extra scans, which is worthwhile when the rows are much wider than their keys.
    """
    duplicate_keys_df = (
        df.groupBy(*keys).agg(F.count("*").alias("_rows")).where("_rows > 1")
    )
    duplicates_df, unique_df = split_by_keys(df, duplicate_keys_df, keys)
    return unique_df.union(latest_per_key(duplicates_df, keys, sequence))
