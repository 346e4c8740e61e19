"""Many-to-one joins that tolerate skewed join keys.

Neither side has a broadcast hint. Spark broadcasts a side whose measured size is under its threshold, and
shuffles otherwise.
"""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.operators.key_filter import split_by_keys


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `facts` to `dimension`, which must have one row per join key.

    Adaptive query execution splits a skewed partition only if neither of the join's shuffles is shared, for
    example with a preceding aggregation or with the next join on the same key. Also joining on a hash of the
    key, seeded differently for each dimension, gives every lookup its own shuffles.
    """
    fact_keys = [F.col(key) for key in keys]
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    dim_keys = [
        F.col(key_aliases[key]).try_cast(facts.schema[key].dataType) for key in keys
    ]
    seed = F.lit(zlib.crc32(",".join(dimension.columns).encode()))
    condition = [F.xxhash64(seed, *fact_keys) == F.xxhash64(seed, *dim_keys)]
    condition += [
        left.eqNullSafe(right) if match_nulls else left == right
        for left, right in zip(fact_keys, dim_keys)
    ]
    return facts.join(dimension.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def filter_new_rows(batch: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the deduplicated batch rows whose key is not in `existing`. Batch rows sharing a key must be identical.

    Keys above the highest existing key are always new. Existing keys are prefiltered against the remaining batch
    keys before any shuffle, so only resent and late-arriving records need a lookup, regardless of batch size.
    """
    possible_duplicates = batch.where(F.col(key) <= existing.agg(F.max(key)).scalar())
    existing_keys = split_by_keys(existing.select(key), possible_duplicates, [key])[
        0
    ].distinct()
    return (
        batch.dropDuplicates([key])
        .join(existing_keys, key, "left_anti")
        .select(batch.columns)
    )
