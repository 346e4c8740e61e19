"""A schema backed by a directory, with one subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.scratch import create_scratch_dir
from claimbook.session import run_sql
from claimbook.sources.files import Folder
from claimbook.sources.tables import DraftTable, TableNotFoundError, Table


class Schema:
    """A collection of tables under one location. The location is created on first write."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def path(self, name: str) -> str:
        """Return the storage path of the named table, export or model."""
        return f"{self.location}/{name}"

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def require(self, *names: str) -> None:
        """Raise `TableNotFoundError` listing any of the given tables that do not exist."""
        if missing := [name for name in names if not self.table(name).exists()]:
            raise TableNotFoundError(f"{self.location} lacks {', '.join(missing)}")

    def table_names(self) -> list[str]:
        """List the names of existing tables."""
        return [
            name
            for name in Folder(self.spark, self.location).names()
            if self.table(name).exists()
        ]

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL against the current table versions, without data masking."""
        return run_sql(self.spark, query, self.table_names(), self.read)


class DraftSchema(Schema):
    """A schema with staged changes. A table's changes are invisible to other readers until it is published."""

    def __init__(self, schema: Schema):
        super().__init__(schema.spark, schema.location)
        self._tables: dict[str, DraftTable] = {}

    def table(self, name: str) -> DraftTable:
        """Return the draft of the named table, creating it on first access."""
        if name not in self._tables:
            self._tables[name] = DraftTable(self.spark, self.path(name))
        return self._tables[name]


def open_schema(spark: SparkSession, location: str | None) -> Schema:
    """Open the schema at `location`, or a temporary schema scoped to the application if no location is given."""
    return Schema(spark, location or create_scratch_dir(spark, "schema"))
