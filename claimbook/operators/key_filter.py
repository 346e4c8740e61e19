"""Bitmap prefilters that reduce a join's shuffle when only a few rows have a match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The broadcast bitmap has at most this many rows of two longs, regardless of the number of keys.
BITMAP_WORDS = 1 << 20


def split_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into candidate key matches with `lookup` and definite non-matches.

    Each lookup key sets one bit of a fixed-size bitmap (a single-hash Bloom filter). The candidates include every
    match, null keys included, and still need an exact join. False positives increase as the bitmap fills, until
    every row is a candidate.
    """
    bit_index = F.pmod(F.xxhash64(*keys), 64 * BITMAP_WORDS)
    word_index = F.shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    # Align the key types: equal values have the same hash only if they have the same type.
    lookup = lookup.select(
        [
            F.col(key).try_cast(dtype).alias(key)
            for key, dtype in rows.select(*keys).dtypes
        ]
    )
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_set = F.getbit(F.zeroifnull("_bits"), bit_offset) == 1
    return joined.where(is_set).select(rows.columns), joined.where(~is_set).select(
        rows.columns
    )


def without_keys(
    rows: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose key is not in `excluded`, in two parts: bitmap false positives and definite non-matches."""
    candidates, unmatched = split_by_keys(rows, excluded, keys)
    # Use a left join and filter: Spark would push an anti join below the bitmap filter and shuffle every row.
    flagged = candidates.join(
        excluded.select(*keys, F.lit(True).alias("_unwanted")), list(keys), "left"
    )
    return flagged.where(F.isnull("_unwanted")).select(rows.columns), unmatched
