"""An exact prefix filter for Jaccard similarity (Bayardo et al., 2007; Xiao et al., 2008).

A text's n-grams are ranked by descending document frequency. If the rarest n-gram it shares with another text has
rank r, their overlap is at most r. Similar texts therefore always share an n-gram that is rare in both, and a
common passage alone does not produce a candidate pair.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimbook.llm.batches import make_text_udf
from claimbook.llm.ngrams import NGrams
from claimbook.operators.joins import lookup_join


def rare_ngrams(texts: DataFrame, ngram_size: int, threshold: float) -> DataFrame:
    """Return each text's prefix n-grams for candidate generation. Requires a unique `node` and non-null `text`.

    The output columns are `node`, `ngram` (a hash), `lowest` (the minimum node containing the n-gram) and
    `is_rarest` (whether it is rare enough to match a text of equal or greater length). Any two texts whose
    similarity reaches `threshold` have a row for the same n-gram, at least one with `is_rarest` set. Hash
    collisions can only add rows.
    """

    def hash_distinct_ngrams(batch: pa.Array) -> pa.Array:
        ngrams = NGrams(pc.utf8_lower(batch), ngram_size)
        first_indices = np.sort(
            np.unique(ngrams.numbers(per_text=True), return_index=True)[1]
        )
        hashes = ngrams.long_hashes()[first_indices].view(np.int64)
        return pa.ListArray.from_arrays(
            np.searchsorted(first_indices, ngrams.bounds), hashes
        )

    ngram_hashes_udf = make_text_udf(
        texts.sparkSession, hash_distinct_ngrams, "array<long>"
    )
    ngram_sets = texts.select(
        "node", ngram_hashes_udf(F.col("text")).alias("ngrams")
    ).withColumn("n_ngrams", F.size("ngrams"))
    postings = ngram_sets.select(
        "node", "n_ngrams", F.explode_outer("ngrams").alias("ngram")
    )
    doc_frequencies = postings.groupBy("ngram").agg(
        F.count("*").alias("n_holders"), F.min("node").alias("lowest")
    )

    # N-grams unique to one text would rank last, so filtering them out does not affect the other ranks.
    shared_ngrams = lookup_join(
        postings, doc_frequencies.where(F.col("n_holders") > 1), ["ngram"], "inner"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("n_holders"), "ngram")
    rank = F.col("rank")
    size = F.col("n_ngrams").cast("long")
    return (
        shared_ngrams.withColumn("rank", F.row_number().over(frequency_window))
        .where(rank / size >= threshold)
        .select(
            "node",
            "ngram",
            "lowest",
            (rank / (2 * size - rank) >= threshold).alias("is_rarest"),
        )
    )
