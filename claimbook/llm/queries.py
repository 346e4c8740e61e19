"""Entry points that run the corpus operators with production settings, given a Spark session and corpus directory.

The directory contains `documents.parquet` (`doc_id`, `text`, ...) and `pages.parquet` (`page_id`, `url`, ...).
Vocabulary files are loaded from `tokenizer_dir`, which defaults to TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.llm.bpe import ByteLevelBpe
from claimbook.llm.columns import null_to_empty
from claimbook.llm.encoder import resolve_tokenizer_path
from claimbook.llm.exact_dedup import deduplicate_stream
from claimbook.llm.jaccard_join import jaccard_join
from claimbook.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES
from claimbook.llm.licenses import scan_licenses
from claimbook.llm.line_dedup import deduplicate_lines
from claimbook.llm.packing import pack_documents
from claimbook.llm.quality import evaluate_documents
from claimbook.llm.sharding import assign_shards, group_links
from claimbook.llm.token_counts import count_tokens
from claimbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlListEntry,
    classify_urls,
    match_url_list,
    mine_rules,
)
from claimbook.scratch import stage_as_parquet

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 2

URL_LIST = (
    UrlListEntry(BLOCK, "net"),
    UrlListEntry(ALLOW, "example.net", "/en/"),
    UrlListEntry(BLOCK, "example.com", "/de/"),
    UrlListEntry(ALLOW, "org", "/fr/"),
)

# DuckDB SQL equivalent of `exact_duplicates`, assuming unique document ids.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER equals AS keep_id,
       count(*) OVER equals AS group_size,
       doc_id = max(doc_id) OVER equals AS kept,
       sha256(normalised) AS text_sha256
FROM (SELECT doc_id,
             translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normalised
      FROM documents)
WINDOW equals AS (PARTITION BY normalised)
"""


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the corpus documents with all columns."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts, cleaned text and filter result."""
    return evaluate_documents(read_documents(spark, corpus_dir))


def packed_sequences(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_documents(spark, corpus_dir),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def exact_duplicates(
    spark: SparkSession, corpus_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document retained from it."""
    groups = deduplicate_stream(spark, f"{corpus_dir}/documents.parquet", state_dir)
    return groups.withColumnRenamed("digest", "text_sha256")


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that already occur elsewhere in the corpus."""
    return deduplicate_lines(read_documents(spark, corpus_dir))


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using word 5-grams and a 0.8 Jaccard threshold."""
    return jaccard_join(read_documents(spark, corpus_dir))


def bpe_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes, for auditing a tokenized corpus."""
    bpe = ByteLevelBpe(spark, resolve_tokenizer_path(RANKS, tokenizer_dir))
    return bpe.round_trip(read_documents(spark, corpus_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked. Pages not matched by `URL_LIST` use rules mined from those that are."""
    pages = spark.read.parquet(f"{corpus_dir}/pages.parquet")
    labelled = pages.select(
        "url", match_url_list(F.col("url"), URL_LIST).verdict.alias("verdict")
    )
    return classify_urls(pages, URL_LIST, mine_rules(labelled))


def token_counts(
    spark: SparkSession,
    corpus_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `limit` tokens."""
    counts = count_tokens(
        read_documents(spark, corpus_dir),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def balanced_shards(
    spark: SparkSession, corpus_dir: str, n_shards: int = 8
) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts where capacity allows.

    A document's size includes one byte for its separator. Byte-balanced shards are reassigned from scratch when
    the shard count changes, so `grown_shard` is always null.
    """
    text = null_to_empty("text")
    documents = read_documents(spark, corpus_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    documents = stage_as_parquet(documents)
    assigned = assign_shards(
        documents.drop("digest"), group_links(documents, F.col("digest")), n_shards
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def license_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's licence name matches (`base_labels` and positions), all labels and the highest score."""

    def join_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    name_matches = F.filter(
        "matches", lambda match: match.template < len(NAME_TEMPLATES)
    )
    return scan_licenses(
        read_documents(spark, corpus_dir), NAME_TEMPLATES + NOTICE_TEMPLATES
    ).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches.place).alias("first_word"),
        F.array_max(name_matches.place).alias("last_word"),
        join_labels(name_matches).alias("base_labels"),
        join_labels(F.col("matches")).alias("labels"),
        F.zeroifnull(F.array_max("matches.score")).alias("score"),
    )
