"""Load landed CSV feeds into typed bronze tables. Malformed records are quarantined, never repaired."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.concurrency import run_concurrently
from claimbook.functions.csv import record_error, split_record, cast_fields
from claimbook.operators.joins import lookup_join
from claimbook.operators.ranking import with_running_totals
from claimbook.scratch import stage_as_parquet
from claimbook.sources.extracts import CLAIM_FIELDS, SCHEMAS
from claimbook.sources.landing import (
    feed_folder,
    read_lines,
    with_line_numbers,
    with_record_flag,
)
from claimbook.sources.schema import Schema
from claimbook.sources.tables import Table

FEEDS = {
    "claims": CLAIM_FIELDS,
    "members": SCHEMAS["bronze_members"],
    "providers": SCHEMAS["bronze_providers"],
}

QUARANTINE_TABLE = "quarantine_landing"
AUDIT = "landing_audit"

# Base `record_seq` for landed records, high enough to avoid collisions with future billing system sequence numbers.
LANDED_RECORD_SEQ = 10**18


def parse_lines(flagged_df: DataFrame) -> DataFrame:
    """Parse lines that have an `is_record` column into `fields`. Invalid lines get a `fault` and keep `raw_text`."""
    error_reason = F.lit("unknown_feed")
    for feed, columns in FEEDS.items():
        error_reason = F.when(
            F.col("feed") == feed, record_error(F.col("fields"), columns)
        ).otherwise(error_reason)
    is_valid = F.col("fault").isNull()
    return (
        flagged_df.withColumn("fields", split_record(F.col("raw_text")))
        .withColumn("fault", error_reason)
        .withColumns(
            {
                "fields": F.when(is_valid, F.col("fields")),
                "raw_text": F.when(~is_valid, F.col("raw_text")),
            }
        )
    )


@contextmanager
def checked(lines: DataFrame) -> Iterator[DataFrame]:
    """Yield the parsed lines, cached to avoid reparsing them for each write."""
    parsed_df = parse_lines(with_record_flag(lines)).persist()
    try:
        yield parsed_df
    finally:
        parsed_df.unpersist()


def get_valid_records(
    parsed_df: DataFrame, feed: str, *extra_columns: str
) -> DataFrame:
    """Return a feed's valid records cast to their declared types, with `file_name` and any `extra_columns`."""
    valid_df = parsed_df.where(
        F.col("is_record") & F.col("fault").isNull() & (F.col("feed") == feed)
    )
    return valid_df.select(
        *cast_fields(F.col("fields"), FEEDS[feed]), "file_name", *extra_columns
    )


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected records of all feeds with their raw text and rejection reason."""
    rejected_df = parsed_df.where(F.col("is_record") & F.col("fault").isNotNull())
    return rejected_df.select(
        "feed", "file_name", F.col("fault").alias("reason"), "raw_text"
    )


def build_file_audit(parsed_df: DataFrame) -> DataFrame:
    """Count total, loaded and rejected records per file, including header-only files."""
    return parsed_df.groupBy("feed", "file_name").agg(
        F.count_if("is_record").alias("record_count"),
        F.count_if(F.col("is_record") & F.col("fault").isNull()).alias("loaded_count"),
        F.count_if(F.col("is_record") & F.col("fault").isNotNull()).alias(
            "rejected_count"
        ),
    )


def require_feed_schema(schema: Schema) -> None:
    """Raise `ValueError` if `bronze_claims` has `record_seq`, which silver requires and landed claims lack."""
    bronze = schema.table("bronze_claims")
    if bronze.exists() and "record_seq" in bronze.version().schema.names:
        raise ValueError(
            f"{schema.location} holds numbered claim records; close a month from the landed files, "
            "or load them into their own schema"
        )


def load_feeds(schema: Schema, landing_dir: str, only_feed: str | None = None) -> None:
    """Overwrite the bronze, quarantine and audit tables from the landed files of all feeds, or of `only_feed`."""
    require_feed_schema(schema)
    folder = feed_folder(landing_dir, only_feed) if only_feed else landing_dir
    with checked(read_lines(schema.spark, folder)) as parsed_df:
        schema.table(AUDIT).replace(build_file_audit(parsed_df))
        tables = {
            f"bronze_{feed}": get_valid_records(parsed_df, feed)
            for feed in ([only_feed] if only_feed else FEEDS)
        }
        tables[QUARANTINE_TABLE] = get_rejected_records(parsed_df)
        run_concurrently(
            schema.spark,
            [partial(schema.table(name).replace, df) for name, df in tables.items()],
        )


def read_new_landed_claims(schema: Schema, landing_dir: str) -> dict[str, DataFrame]:
    """Return new records for the quarantine table and `bronze_claims`, from the claim files each has not loaded.

    Valid records get `file_name`, `line_no` and a `record_seq` greater than any stored value, ordered by landing
    time, file name and line number. Files are identified by name, and those already in bronze are skipped, so
    the quarantine table must be published first.
    """
    bronze = schema.table("bronze_claims")
    quarantine = schema.table(QUARANTINE_TABLE)
    lines = read_lines(
        schema.spark, feed_folder(landing_dir, "claims"), _loaded_file_names(bronze)
    )
    parsed_df = stage_as_parquet(parse_lines(with_line_numbers(lines)))
    valid_df = get_valid_records(parsed_df, "claims", "line_no", "landed_at")

    files = valid_df.groupBy("landed_at", "file_name").agg(
        F.max("line_no").alias("lines")
    )
    files = with_running_totals(
        files, [], [F.col("landed_at"), F.col("file_name")], {"so_far": F.col("lines")}
    )
    base_seq = F.greatest(
        bronze.read().agg(F.max("record_seq")).scalar(), F.lit(LANDED_RECORD_SEQ)
    )
    offsets = files.select(
        "landed_at",
        "file_name",
        (base_seq + F.col("so_far") - F.col("lines")).alias("start"),
    )
    numbered_df = lookup_join(valid_df, offsets, ["landed_at", "file_name"]).withColumn(
        "record_seq", F.expr("start + line_no")
    )
    return {
        QUARANTINE_TABLE: get_rejected_records(parsed_df).where(
            ~F.col("file_name").isin(_loaded_file_names(quarantine))
        ),
        "bronze_claims": numbered_df.drop("landed_at", "start"),
    }


def _loaded_file_names(table: Table) -> list[str]:
    """Return the file names already loaded into the table. Collects one name per file, as Spark's file listing does."""
    if not table.exists() or "file_name" not in table.version().schema.names:
        return []
    return [
        name
        for (name,) in table.read().select("file_name").dropna().distinct().collect()
    ]
