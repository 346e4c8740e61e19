"""Table updates, merges and snapshot diffs, implemented as DataFrame transformations."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.operators.key_filter import split_by_keys

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


class KeyViolationError(ValueError):
    """Raised when a key that must uniquely identify rows is duplicated or null."""


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `KeyViolationError` with sample violations if any key is duplicated or null."""
    has_null_key = reduce(or_, [F.col(key).isNull() for key in keys])
    violations = (
        df.groupBy(*keys).count().where((F.col("count") > 1) | has_null_key).take(3)
    )
    if violations:
        raise KeyViolationError(
            f"{', '.join(keys)} must be unique and not null; found {violations}"
        )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update rows matching `condition`, preserving column types. All expressions use the pre-update values."""
    types = {field.name: field.dataType for field in df.schema}
    if unknown := assignments.keys() - types.keys():
        raise ValueError(f"Cannot update unknown columns: {', '.join(sorted(unknown))}")
    return df.withColumns(
        {
            name: F.when(condition, expr.cast(types[name])).otherwise(F.col(name))
            for name, expr in assignments.items()
        }
    )


def update_changes(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Return only the rows that `update_where` changes, with their post-update values and `row_change`."""
    values = F.struct(*assignments)
    updated_df = update_where(
        df.where(condition).withColumn("_old", values), condition, assignments
    )
    return updated_df.where(~values.eqNullSafe(F.col("_old"))).select(
        *df.columns, F.lit(UPDATED).alias("row_change")
    )


def merge_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    sequence: str | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the source rows a merge would upsert, with `row_change` and the matched target's `carried` columns.

    With `sequence`, only a higher value updates a target row, so stale and replayed rows are ignored.
    Without it, any difference is an update. The target is filtered to the source's keys before the shuffle.
    """
    return merge_outcomes(target, source, keys, sequence, carried).where(
        F.col("row_change").isNotNull()
    )


def merge_outcomes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    sequence: str | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Like `merge_changes`, but also return no-op source rows, with a null `row_change`."""
    comparand = F.col(sequence) if sequence else F.struct(*source.columns)
    matched_df, _ = split_by_keys(target, source, keys)
    existing_df = matched_df.select(
        *keys, *carried, comparand.alias("_stored"), F.lit(True).alias("_matched")
    )
    is_update = (
        comparand > F.col("_stored")
        if sequence
        else ~comparand.eqNullSafe(F.col("_stored"))
    )
    change = F.when(F.col("_matched").isNull(), INSERTED).when(is_update, UPDATED)
    return source.join(existing_df, list(keys), "left").select(
        *source.columns, change.alias("row_change"), *carried
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `target` with `changes` upserted by key."""
    unchanged_df = target.join(changes.select(*keys), list(keys), "left_anti")
    return unchanged_df.select(target.columns).union(changes.select(target.columns))


def align_columns(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Align both DataFrames to the union of their columns, in the same order, filling missing columns with null."""
    schema_df = left.limit(0).unionByName(right.limit(0), allowMissingColumns=True)
    return schema_df.unionByName(left, allowMissingColumns=True), schema_df.unionByName(
        right, allowMissingColumns=True
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of rows that differ between two snapshots, with `row_change`: inserted, updated or deleted.

    The comparison is null-safe, and a column missing from one snapshot is treated as null there.
    """
    before, after = align_columns(before, after)
    old_df = before.select(*keys, F.struct("*").alias("old"))
    new_df = after.select(*keys, F.struct("*").alias("new"))
    change = (
        F.when(F.col("old").isNull(), INSERTED)
        .when(F.col("new").isNull(), DELETED)
        .otherwise(UPDATED)
    )
    return (
        old_df.join(new_df, list(keys), "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(*keys, change.alias("row_change"))
    )
