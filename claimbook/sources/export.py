"""CSV exports for finance staff that preserve free text and amounts on a round trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimbook.sources.files import Folder
from claimbook.sources.publishing import Publication

# Standard CSV. Spark's defaults would escape quotes with backslashes and trim the values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, location: str) -> str:
    """Publish `df` as CSV at `location`, replacing any previous export, and return the output directory.

    Each task writes its own part file with a header row. The previous export is archived under `_replaced`,
    which Spark ignores, so readers of `location` see only one set of files.
    """
    publication = Publication(df.sparkSession, location)
    root_dir = Folder(df.sparkSession, location)
    previous_dir_name = (
        publication.current_folder().rpartition("/")[2] if publication.count() else None
    )
    output_dir = publication.replace(
        df.write.options(**_CSV_OPTIONS, quoteAll=True).csv
    )
    if previous_dir_name and root_dir.has(previous_dir_name):
        root_dir.move_entry(previous_dir_name, "_replaced")
    return output_dir


def read_export(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the current export at `location`. Nulls and empty strings are both read as null."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(Publication(spark, location).current_folder())
