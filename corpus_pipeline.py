"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the last preserve
their input columns. Null and empty texts are dropped in the first stage and duplicate rows in the third. An
empty corpus produces an empty result.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.llm.encoder import resolve_tokenizer_path
from claimbook.llm.jaccard_join import drop_near_duplicates
from claimbook.llm.line_dedup import remove_repeated_chunks
from claimbook.llm.packing import pack_documents
from claimbook.llm.quality import clean_documents
from claimbook.llm.queries import END_OF_DOCUMENT, TOKENIZER, read_documents
from claimbook.scratch import stage_as_parquet
from claimbook.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are short, repetitive or lose too much text in cleaning."""
    return _recompute_char_counts(clean_documents(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate chunks of consecutive lines, keeping the first occurrence, and drop documents left empty."""
    return _recompute_char_counts(remove_repeated_chunks(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the one with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 1024-token sequences."""
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the stages on a corpus folder and write the packed pieces to a folder that does not exist yet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the pieces, as Parquet")
    args = parser.parse_args(arguments)
    run(build_session(), args.corpus).write.parquet(args.output)


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
