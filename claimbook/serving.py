"""Serving layer for table previews, metric views and ad hoc SQL, with a common column masking policy."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from claimbook.layers.access import Layers
from claimbook.metrics.registry import MetricRegistry
from claimbook.metrics.view import MetricView
from claimbook.operators.masking import PROTECTED_COLUMNS, masked
from claimbook.session import run_sql
from claimbook.sources.export import write_export
from claimbook.sources.schema import Schema

VIEW_PREFIX = "mv_"


class Caller:
    """A principal that reads the data at a location with the permissions of its groups.

    Protected columns are masked at read time in every table that contains them, so filters, joins and
    aggregations never operate on the unmasked values.
    """

    def __init__(
        self, spark: SparkSession, location: str, groups: Collection[str] | None = None
    ):
        self._spark = spark
        self._groups = frozenset(groups or ())
        self._schema = Schema(spark, location)
        self._layers = Layers(spark, location)
        self._registry = MetricRegistry(spark, location)

    def table(self, name: str, version: int | None = None) -> DataFrame:
        """Read the latest or a specified version of a stored table, with masking applied."""
        return self.masked(self._schema.table(name).read(version))

    def view(self, name: str) -> MetricView:
        """Return a metric view whose source tables are masked for this caller."""
        return MetricView(self._registry.view(name).definition, self._read)

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL, exposing stored tables and extracts by name and metric views as `mv_<name>`."""
        views = {f"{VIEW_PREFIX}{name}": name for name in self._registry.names()}

        def read_table(name: str) -> DataFrame:
            return (
                self.view(views[name]).rows_with_inputs()
                if name in views
                else self._read(name)
            )

        return run_sql(
            self._spark, statement, [*self._layers.table_names(), *views], read_table
        )

    def export(self, statement: str, location: str) -> str:
        """Publish the result of a SQL statement as CSV and return the output directory."""
        return write_export(self.sql(statement), location)

    def masked(self, df: DataFrame) -> DataFrame:
        """Mask the protected columns in `df` that this caller is not authorized to read."""
        rules = {
            column: group
            for column, group in PROTECTED_COLUMNS.items()
            if column in df.columns
        }
        return masked(df, rules, self._groups)

    def _read(self, name: str) -> DataFrame:
        return self.masked(self._layers.table(name))
