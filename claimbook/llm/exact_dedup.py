"""Exact deduplication of an append-only folder of Parquet documents using stateful streaming.

State is stored in RocksDB and never expires. It is keyed by the SHA-256 of the normalised text and stores no
text, only the id and locator (file and row) of the first document seen, the largest id, and a count. When a
document matches an existing digest, both texts are fetched by locator and compared in full, so a hash collision
never merges different texts.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.llm.columns import ascii_lower, null_to_empty
from claimbook.operators.joins import lookup_join
from claimbook.operators.key_filter import split_by_keys
from claimbook.scratch import stage_as_parquet
from claimbook.session import changed_settings
from claimbook.sources.schema import Schema, open_schema
from claimbook.streaming.runner import (
    MAX_BYTES_PER_BATCH,
    run_available_now,
    is_batch_applied,
    empty_batch,
)

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Prevent each partition's state store from preallocating megabytes of disk that it may never use.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SOURCE_SCHEMA = "doc_id long, text string"
_STREAM, _VERDICTS = "exact_dedup", "verdicts"


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)


def deduplicate_stream(
    spark: SparkSession,
    source: str,
    state_folder: str | None = None,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Ingest new files from `source`, a Parquet file or folder, and return cumulative deduplication results.

    Reuse the same `state_folder` to resume from the last checkpoint, including after a crash. Without one, state
    lasts only for the lifetime of the application. Source files must not be moved, modified or deleted.

    Texts are duplicates if they match after ASCII lowercasing, with null treated as empty. Returns one row per
    document: `doc_id`, `keep_id` (the largest id in its duplicate group), `group_size`, `kept` and `digest`.
    Exactly one row per group is kept, even with duplicate ids; null ids sort lowest. Other columns are ignored.
    Invalid UTF-8 bytes are read as U+FFFD.
    """
    schema = open_schema(spark, state_folder)
    reader = spark.readStream.schema(_SOURCE_SCHEMA).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    documents = reader.parquet(_to_glob_pattern(source)).select(
        digest(_normalised_text()).alias("digest"),
        F.struct("doc_id", _row_locator()).alias("document"),
    )
    # The micro-batch timestamp is checkpointed with its offsets, so the first document is stable across replays.
    timestamped = documents.withColumn("arrived", F.current_timestamp())
    state = timestamped.groupBy("digest").agg(
        F.min(F.struct("arrived", "document")).getField("document").alias("first"),
        F.max("document").alias("keeper"),
        F.count("*").alias("group_size"),
    )
    events = documents.unionByName(state, allowMissingColumns=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Consume the batch even if it was already applied, so that Spark commits its state.
        batch = stage_as_parquet(batch)
        if not is_batch_applied(schema, _VERDICTS, _STREAM, batch_id):
            schema.table(_VERDICTS).append(
                _check_hash_collisions(batch, source), {_STREAM: batch_id}
            )

    with changed_settings(spark, STATE_STORE_CONF):
        run_available_now(events, schema, _STREAM, write_batch, output_mode="update")
    if not schema.table(_VERDICTS).exists():
        write_batch(empty_batch(events), -1)
    return _groups(schema)


def _normalised_text() -> Column:
    return ascii_lower(null_to_empty("text"))


def _row_locator() -> Column:
    return F.struct("_metadata.file_path", "_metadata.row_index").alias("locator")


def _to_glob_pattern(path: str) -> str:
    """Return a glob matching only `path`, since file streams accept folders and globs but not single files."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return parent + slash + "{" + re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", name) + "}"


def _check_hash_collisions(batch: DataFrame, source: str) -> DataFrame:
    """Join each document to its digest's state, setting `own_text` if it differs from that digest's first text."""
    documents = batch.where(F.isnull("group_size")).select("digest", "document")
    joined = lookup_join(
        documents, batch.where(F.isnotnull("group_size")).drop("document"), ["digest"]
    )
    joined = stage_as_parquet(
        joined.select(
            "*", "document.locator", F.col("first.locator").alias("first_locator")
        )
    )
    is_candidate = F.col("locator") != F.col("first_locator")
    candidates = joined.where(is_candidate)

    texts = stage_as_parquet(
        _fetch_texts(
            candidates.select(
                F.explode(F.array("locator", "first_locator")).alias("locator")
            ),
            source,
        )
    )
    text_pairs = lookup_join(
        lookup_join(candidates, texts, ["locator"]),
        texts.toDF("first_locator", "first_text"),
        ["first_locator"],
    )
    is_missing = F.isnull("text") | F.isnull("first_text")
    colliding_text = F.when(
        is_missing,
        F.raise_error(f"A file that was read earlier is missing from {source}"),
    ).when(F.col("text") != F.col("first_text"), F.col("text"))
    verified = text_pairs.withColumn("own_text", colliding_text).unionByName(
        joined.where(~is_candidate), allowMissingColumns=True
    )
    return verified.select("digest", "document", "keeper", "group_size", "own_text")


def _fetch_texts(locators: DataFrame, source: str) -> DataFrame:
    """Fetch the normalised texts at `locators`, scanning only the referenced files. May return extra rows."""
    file_paths = [
        path for (path,) in locators.select("locator.file_path").distinct().collect()
    ]
    documents = locators.sparkSession.read.schema(_SOURCE_SCHEMA).parquet(
        _to_glob_pattern(source)
    )
    texts = documents.where(F.col("_metadata.file_path").isin(file_paths)).select(
        _row_locator(), "text"
    )
    return split_by_keys(texts, locators, ["locator"])[0].withColumn(
        "text", _normalised_text()
    )


def _groups(schema: Schema) -> DataFrame:
    """Join each document to its digest's latest state, regrouping by text where there is a hash collision."""
    dedup_results = schema.read(_VERDICTS)
    latest_states = dedup_results.groupBy("digest").agg(
        F.max("keeper").alias("keeper"),
        F.max("group_size").alias("group_size"),
        (F.count("own_text") > 0).alias("is_shared"),
    )
    colliding_digests = (
        dedup_results.where(F.isnotnull("own_text")).select("digest").distinct()
    )
    collision_groups = (
        lookup_join(dedup_results, colliding_digests, ["digest"], "left_semi")
        .groupBy("digest", "own_text")
        .agg(F.max("document").alias("keeper"), F.count("*").alias("group_size"))
    )
    groups = latest_states.where(~F.col("is_shared")).unionByName(
        collision_groups, allowMissingColumns=True
    )
    documents = dedup_results.select("digest", "own_text", "document")
    return lookup_join(
        documents, groups, ["digest", "own_text"], match_nulls=True
    ).select(
        "document.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("document") == F.col("keeper")).alias("kept"),
        "digest",
    )
