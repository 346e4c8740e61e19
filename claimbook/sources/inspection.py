"""Size statistics and version history for stored tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimbook.operators.changes import (
    DELETED,
    INSERTED,
    UPDATED,
    diff_snapshots,
    align_columns,
)
from claimbook.operators.stacking import union_all
from claimbook.sources.tables import Table, Version


def describe_files(table: Table) -> DataFrame:
    """Return one row with the current version's row count, column count, data file count and size in bytes."""
    version = table.version()
    paths = [f"{table.location}/{folder}" for folder in version.folders]
    # Selecting only `length` lists the files without reading them; Spark skips hidden marker and checksum files.
    files = (
        table.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
        .select("length")
    )
    rows = table.read().select(F.lit(None).cast("long").alias("length"))
    return rows.union(files).agg(
        F.count_if(F.col("length").isNull()).alias("row_count"),
        F.lit(len(version.schema)).alias("column_count"),
        F.count("length").alias("file_count"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("size_bytes"),
    )


def describe_history(table: Table) -> DataFrame:
    """Return one row per version with its operation and its total, inserted, updated and deleted row counts.

    In a table without keys, changed rows cannot be matched across versions, so an update is counted as a
    delete and an insert.
    """
    versions = [table.version(number) for number in range(table.version().number + 1)]
    change_counts = [
        F.count_if(F.col("row_change") == kind).alias(f"rows_{kind}")
        for kind in (INSERTED, UPDATED, DELETED)
    ]
    history_df = union_all(
        _changes(table, previous, version).agg(
            F.lit(version.number).alias("version"),
            F.lit(version.operation).alias("operation"),
            *change_counts,
        )
        for previous, version in zip([None, *versions], versions)
    )
    row_count = F.sum(F.col("rows_inserted") - F.col("rows_deleted")).over(
        Window.orderBy("version")
    )
    return history_df.select(
        "version",
        "operation",
        row_count.alias("row_count"),
        "rows_inserted",
        "rows_updated",
        "rows_deleted",
    ).orderBy("version")


def _changes(table: Table, previous: Version | None, version: Version) -> DataFrame:
    """Return the `row_change` of each row that differs between two consecutive versions."""
    if previous is None:
        return _label_changes(table.read(version.number), INSERTED)
    old_df = table.read_unshared(previous.number, version.number)
    new_df = table.read_unshared(version.number, previous.number)
    if not previous.folders_beyond(version):
        return _label_changes(new_df, INSERTED)
    if version.keys and version.keys == previous.keys:
        return diff_snapshots(old_df, new_df, version.keys).select("row_change")
    old_df, new_df = align_columns(old_df, new_df)
    return _label_changes(new_df.exceptAll(old_df), INSERTED).union(
        _label_changes(old_df.exceptAll(new_df), DELETED)
    )


def _label_changes(df: DataFrame, change_type: str) -> DataFrame:
    return df.select(F.lit(change_type).alias("row_change"))
