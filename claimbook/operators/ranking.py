"""Ranks and running totals for groups too large for a plain window, which processes each group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.operators.joins import lookup_join
from claimbook.scratch import checkpoint_dataframe


def with_ranks(
    df: DataFrame, groups: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    """Add one column per entry of `ranks`: the row's rank in its group by that value, ascending with nulls last.

    Ties share a rank and leave a gap; negate a value to rank it descending. The window runs only over the
    count of each distinct value, which suits low-cardinality values such as rounded rates and counts.
    `df` is evaluated again for each rank, so checkpoint it if it is expensive to compute.
    """
    rank_window = Window.partitionBy(*groups).orderBy(F.asc_nulls_last("_value"))
    ranked = df
    for name, value in ranks.items():
        histogram = df.groupBy(*groups, value.alias("_value")).agg(
            F.count("*").alias("_ties")
        )
        rank = F.sum("_ties").over(rank_window) - F.col("_ties") + 1
        value_ranks = histogram.select(*groups, "_value", rank.cast("int").alias(name))
        ranked = lookup_join(
            ranked.withColumn("_value", value),
            value_ranks,
            [*groups, "_value"],
            match_nulls=True,
        )
    return ranked.drop("_value")


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add one column per entry of `totals`: that value's cumulative sum in the group, including the current row.

    `order` must have no ties within a group, and null values count as 0. Summing a literal 1 gives row numbers.

    Rows are range-partitioned evenly along the sort order, even with skewed groups or values. Each partition
    is summed independently, starting from an offset row that holds the totals of the preceding partitions.
    """
    values = df.withColumns(
        {name: F.zeroifnull(value) for name, value in totals.items()}
    )
    # Range boundaries are sampled, so checkpoint to ensure that both passes read the same partitions.
    partitioned = checkpoint_dataframe(
        values.repartitionByRange(*groups, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    partition_keys = [*groups, "_slice"]
    offset_window = (
        Window.partitionBy(*groups)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(partition_keys)
        .agg(*[F.sum(name).alias(name) for name in totals])
        .withColumns({name: F.sum(name).over(offset_window) for name in totals})
        .withColumn("_opens_slice", F.lit(True))
    )

    partition_window = Window.partitionBy(partition_keys).orderBy(
        F.asc_nulls_last("_opens_slice"), *order
    )
    cumulative_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partitioned.unionByName(offsets, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(cumulative_window) for name in totals})
        .where(F.col("_opens_slice").isNull())
        .drop("_slice", "_opens_slice")
    )
