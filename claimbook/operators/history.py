"""Slowly changing dimension (SCD Type 2) history for a table that arrives as full snapshots.

A history has the table's columns plus `valid_from`, the first version in which the row was valid, and
`valid_to`, the first version in which it was no longer valid, or null if the row is current.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_history(
    snapshots: DataFrame, keys: Sequence[str], last_version: int
) -> DataFrame:
    """Build a history in one pass from snapshots numbered by a `version` column, up to `last_version`.

    A key has at most one row per snapshot, so the number of snapshots bounds each window partition.
    """
    columns = [name for name in snapshots.columns if name != "version"]
    row = F.struct(*columns)
    version = F.col("version")
    key_window = Window.partitionBy(*keys).orderBy("version")
    is_unchanged = (F.lag(version).over(key_window) == version - 1) & F.lag(row).over(
        key_window
    ).eqNullSafe(row)
    last_valid_version = F.max(version)
    return (
        snapshots.withColumn(
            "_starts_at", F.when(is_unchanged, None).otherwise(version)
        )
        .withColumn("valid_from", F.max("_starts_at").over(key_window))
        .groupBy(*columns, "valid_from")
        .agg(
            F.when(last_valid_version < last_version, last_valid_version + 1).alias(
                "valid_to"
            )
        )
    )


def history_changes(
    history: DataFrame, snapshot: DataFrame, keys: Sequence[str], version: int
) -> DataFrame:
    """Return the history rows to expire and insert when `snapshot` is recorded as `version`."""
    row = F.struct(
        *[name for name in history.columns if name not in ("valid_from", "valid_to")]
    )
    current = history.where(F.col("valid_to").isNull()).select(
        *keys, row.alias("old"), "valid_from"
    )
    incoming = snapshot.select(*keys, row.alias("new"))
    expired_row = F.struct(
        F.col("old").alias("row"), F.col("valid_from"), F.lit(version).alias("valid_to")
    )
    inserted_row = F.struct(
        F.col("new").alias("row"),
        F.lit(version).alias("valid_from"),
        F.lit(None).cast("int").alias("valid_to"),
    )
    return (
        current.join(incoming, list(keys), "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(F.inline(F.array(expired_row, inserted_row)))
        .where(F.col("row").isNotNull())
        .select("row.*", "valid_from", "valid_to")
    )


def snapshot_at(history: DataFrame, version: int) -> DataFrame:
    """Return the table as of `version`."""
    is_valid = (F.col("valid_from") <= version) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > version)
    )
    return history.where(is_valid).drop("valid_from", "valid_to")
