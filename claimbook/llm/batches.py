"""Apply functions to text columns in size-bounded Arrow batches.

Spark strings can contain arbitrary bytes, but Arrow requires valid UTF-8, so malformed bytes are replaced with U+FFFD.
"""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimbook.llm.columns import to_valid_utf8

# Batch functions need tens of bytes of working memory per input byte.
BATCH_BYTES = 2 << 20

_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_by_bytes(row_sizes: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most `batch_bytes` each. An oversized row gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(row_sizes.to_numpy(), dtype=np.int64)])
    start = 0
    while start < len(row_sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + batch_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as a contiguous byte buffer and their start offsets, ending with the total length."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and byte offsets. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def make_text_udf(
    spark: SparkSession, batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap `batch_fn` in an Arrow UDF. It receives batches of non-null texts and must return one value per text."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(texts[span])
                for span in slice_by_bytes(pc.binary_length(texts), BATCH_BYTES)
            ]
        )

    configure_workers(spark)
    udf = F.arrow_udf(apply_in_batches, return_type)
    return lambda text: udf(to_valid_utf8(text))


def map_batches(
    documents: DataFrame,
    make_batch_fn: Callable[[], Callable[[pa.RecordBatch], dict]],
    columns_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map each batch of `doc_id` and `text` to any number of rows with `doc_id` and the columns in `columns_ddl`.

    Null texts are passed as empty strings. Each task calls `make_batch_fn` once to create its batch function.
    """
    schema = StructType([documents.schema["doc_id"], *StructType.fromDDL(columns_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            for span in slice_by_bytes(pc.binary_length(batch["text"]), batch_bytes):
                yield pa.RecordBatch.from_pydict(batch_fn(batch[span]), arrow_schema)

    configure_workers(documents.sparkSession)
    return documents.select("doc_id", to_valid_utf8("text").alias("text")).mapInArrow(
        process_partition, schema
    )


def configure_workers(spark: SparkSession) -> None:
    """Configure the session to run this library's text functions in Python workers.

    Unless already set, cap Arrow transfers so that they usually fit in one batch; Spark's default would buffer
    10,000 texts in both the JVM and Python. Also add the library's driver-side path to the workers' PYTHONPATH.
    This works on a single machine or shared filesystem; otherwise, install the library or ship it with `--py-files`.
    """
    if spark.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_CONF, BATCH_BYTES * 3 // 4)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).absolute().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
