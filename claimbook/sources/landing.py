"""Read and write CSV files in the landing zone.

Each feed has a folder `<landing>/feed=<feed>`. A landed file is either a plain file, whose landing time is its
modification time, or a set of parts under `file_name=<name>/landed_at=<microseconds>/lines_before=<count>`, which
lets a large file be written in parallel. Concatenating the parts in order gives the full file.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.functions.dates import timestamp_ntz_lit
from claimbook.operators.joins import lookup_join
from claimbook.operators.scan_order import number_within_files, number_within_splits
from claimbook.sources.files import Folder

LINES_PER_PART = 1_000_000

_FILE_KEY = ["feed", "file_name"]
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def feed_folder(landing_dir: str, feed: str) -> str:
    """Return the path of a feed's landing folder."""
    return f"{landing_dir}/feed={feed}"


def land_files(
    lines: DataFrame, landing_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write archived lines (`feed`, `file_name`, `line_no`, `line_text`) into the landing folder, unchanged."""
    files = lines.groupBy(_FILE_KEY).agg(
        F.min("line_no").alias("header_no"), F.min("landed_at").alias("first_landed")
    )
    line_offset = F.col("line_no") - F.col("header_no")
    partition_columns = {
        **{name: _encoded(F.col(name)) for name in _FILE_KEY},
        "landed_at": F.timestamp_diff(
            "MICROSECOND", timestamp_ntz_lit(datetime(1970, 1, 1)), "first_landed"
        ),
        "lines_before": line_offset - line_offset % lines_per_part,
    }
    # An explicit partition count keeps Spark from coalescing many small files into a single write task.
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        lookup_join(lines, files, _FILE_KEY)
        .withColumns(partition_columns)
        .repartition(num_partitions, *partition_columns)
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, "line_text")
        .write.mode("append")
        .partitionBy(*partition_columns)
        .text(landing_dir, lineSep="\r\n")
    )


def read_lines(
    spark: SparkSession, folder: str, excluded_files: Collection[str] = ()
) -> DataFrame:
    """Read all lines of the files under `folder`, with source file metadata. Large files are read in splits.

    Files named in `excluded_files` are pruned from the listing and never opened.
    """
    lines = _located(
        spark.read.schema("value string").options(**_TEXT_OPTIONS).text(folder)
    )
    return lines.where(~_file_name().isin(*excluded_files))


def stream_lines(
    spark: SparkSession, folder: str, max_bytes_per_batch: int
) -> DataFrame:
    """Read lines like `read_lines`, as a stream that processes each file once."""
    Folder(spark, folder).create()
    reader = spark.readStream.schema("value string").options(
        **_TEXT_OPTIONS, maxBytesPerTrigger=max_bytes_per_batch
    )
    return _located(reader.text(folder))


def with_record_flag(lines: DataFrame) -> DataFrame:
    """Add `is_record`, which is false for headers and empty lines. The input must still be in scan order.

    The header is identified by position, regardless of content. Lines are numbered per split rather than
    per file, so a large file does not have to be processed by a single task.
    """
    is_first_in_part = (F.col("split_start") == 0) & (F.col("line_in_split") == 1)
    return _flag_records(
        number_within_splits(lines, "line_in_split"),
        is_first_in_part & (_lines_before() == 0),
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Flag records like `with_record_flag`, and add the per-file `line_no` and `landed_at` in microseconds."""
    line_no = _lines_before() + F.col("line_in_part")
    landed_at = F.coalesce(
        _partition_value("landed_at").cast("long"), F.unix_micros("modified_at")
    )
    numbered_df = number_within_files(lines, "line_in_part")
    return _flag_records(
        numbered_df,
        line_no == 1,
        line_no.alias("line_no"),
        landed_at.alias("landed_at"),
    )


def _flag_records(
    lines: DataFrame, is_header: Column, *extra_columns: Column
) -> DataFrame:
    return lines.select(
        _partition_value("feed").alias("feed"),
        _file_name().alias("file_name"),
        "raw_text",
        (~is_header & (F.col("raw_text") != "")).alias("is_record"),
        *extra_columns,
    )


def _file_name() -> Column:
    return F.coalesce(
        _partition_value("file_name"), _url_decode(F.substring_index("path", "/", -1))
    )


def _lines_before() -> Column:
    return F.zeroifnull(_partition_value("lines_before").cast("long"))


def _located(text_df: DataFrame) -> DataFrame:
    line = F.col("value")
    return text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("raw_text"),
    )


def _partition_value(name: str) -> Column:
    """Extract the path's last `name=value` partition value, undoing URI, partition path and `_encoded` escaping."""
    prefix = f"/{name}="
    value = F.substring_index(F.substring_index("path", prefix, -1), "/", 1)
    decoded = F.when(
        value.contains("%"), _url_decode(_url_decode(_url_decode(value)))
    ).otherwise(value)
    return F.when(
        F.col("path").contains(prefix),
        F.when(value == _HIVE_DEFAULT_PARTITION, "").otherwise(decoded),
    )


def _encoded(text: Column) -> Column:
    """URL-encode the text, since some file systems and locales do not support non-ASCII file names."""
    return F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))


def _url_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
