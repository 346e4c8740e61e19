"""Helpers for running a file stream until all available input is processed.

Spark checkpoints a stream's progress, but replays the last micro-batch after a crash. Every batch handler in
this package is therefore idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimbook.sources.files import Folder
from claimbook.sources.schema import Schema

# Approximate limit on input bytes per micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 64 << 30


def stream_parquet(
    spark: SparkSession, inbox: str, input_schema: StructType, max_bytes_per_batch: int
) -> DataFrame:
    """Return a stream that reads each Parquet file arriving in `inbox` once."""
    Folder(spark, inbox).create()
    return (
        spark.readStream.schema(input_schema)
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .parquet(inbox)
    )


def run_available_now(
    stream: DataFrame,
    schema: Schema,
    stream_name: str,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Pass all available input to `batch_handler` in micro-batches, then stop.

    The checkpoint is stored under `stream_name`, alongside the schema's tables, and the next call resumes from it.
    """
    writer = stream.writeStream.foreachBatch(batch_handler).option(
        "checkpointLocation", schema.path(f"streams/{stream_name}")
    )
    writer.outputMode(output_mode).trigger(availableNow=True).start().awaitTermination()


def empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty micro-batch, used to create empty tables for readers when no input has arrived yet."""
    return stream.sparkSession.createDataFrame([], stream.schema).limit(0)


def is_batch_applied(
    schema: Schema, table_name: str, stream_name: str, batch_id: int
) -> bool:
    """Return whether a table already contains a micro-batch, based on the marker committed with its data."""
    last_batch_id = schema.table(table_name).mark(stream_name)
    return last_batch_id is not None and batch_id <= last_batch_id
