"""CLI commands for routine operations on a stored schema. Each returns a DataFrame to display."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from claimbook.functions.filters import Selection
from claimbook.layers.access import Layers
from claimbook.metrics.registry import MetricRegistry
from claimbook.models.denial_risk import DenialRiskModel, prepare_claim_examples
from claimbook.models.recovery import RecoveryModel
from claimbook.operators.stacking import union_with_label
from claimbook.reports.dashboard import apply_cross_filter
from claimbook.serving import Caller
from claimbook.sources import feeds, remittance
from claimbook.sources.inspection import describe_files, describe_history
from claimbook.sources.schema import Schema
from claimbook.sources.tables import TableNotFoundError
from claimbook.streaming import claims, ingest, kpis


def sql(
    spark: SparkSession, schema: str, query: str, groups: list[str] | None = None
) -> DataFrame:
    """Run Spark SQL against a schema's tables and metric views with the access permissions of `groups`."""
    return Caller(spark, schema, groups).sql(query)


def tables(spark: SparkSession, schema: str) -> DataFrame:
    """List a schema's tables with their row, column and file counts and size in bytes."""
    db = Schema(spark, schema)
    if not (table_names := db.table_names()):
        raise TableNotFoundError(f"There are no tables at {schema}")
    return union_with_label(
        "table_name", {name: describe_files(db.table(name)) for name in table_names}
    )


def show(
    spark: SparkSession,
    schema: str,
    table: str,
    version: int | None = None,
    groups: list[str] | None = None,
) -> DataFrame:
    """Read the current or a given version of a table with the access permissions of `groups`."""
    return Caller(spark, schema, groups).table(table, version)


def history(spark: SparkSession, schema: str, table: str) -> DataFrame:
    """Return a table's version history with the rows changed per version."""
    return describe_history(Schema(spark, schema).table(table))


def detail(spark: SparkSession, schema: str, table: str) -> DataFrame:
    """Return a table's row, column and file counts and size in bytes."""
    return describe_files(Schema(spark, schema).table(table))


def alter(
    spark: SparkSession, schema: str, table: str, new_column: str, data_type: str
) -> DataFrame:
    """Add a column of the given Spark SQL type to a table; it is null for existing rows."""
    Schema(spark, schema).table(table).add_column(
        new_column, DataType.fromDDL(data_type)
    )
    return detail(spark, schema, table)


def update(
    spark: SparkSession,
    schema: str,
    table: str,
    column: str,
    value: str,
    condition: str,
) -> DataFrame:
    """Set a column to `value` in rows matching `condition`; both are Spark SQL expressions."""
    Schema(spark, schema).table(table).update(
        F.expr(condition), {column: F.expr(value)}
    )
    return detail(spark, schema, table)


def merge(
    spark: SparkSession,
    schema: str,
    table: str,
    query: str,
    sequence: str | None = None,
) -> DataFrame:
    """Upsert a Spark SQL query result into a table on its keys and return row counts by change type."""
    db = Schema(spark, schema)
    return db.table(table).merge(db.sql(query), sequence).groupBy("row_change").count()


def restore(spark: SparkSession, schema: str, table: str, version: int) -> DataFrame:
    """Restore a table to an earlier version."""
    Schema(spark, schema).table(table).restore(version)
    return detail(spark, schema, table)


def compact(spark: SparkSession, schema: str, table: str) -> DataFrame:
    """Compact a table's small files into fewer, larger ones."""
    Schema(spark, schema).table(table).compact()
    return detail(spark, schema, table)


def dataset(
    spark: SparkSession, schema: str, name: str, where: Selection | None = None
) -> DataFrame:
    """Read and filter a stored dashboard dataset, ignoring filters on columns it does not have."""
    return apply_cross_filter({name: Schema(spark, schema).read(name)}, where or {})[
        name
    ]


def ask(
    spark: SparkSession,
    location: str,
    measures: list[str],
    by: list[str] | None = None,
    where: Selection | None = None,
    view: str = "finance",
    order: list[str] | None = None,
    groups: list[str] | None = None,
) -> DataFrame:
    """Query a metric view for measures grouped by dimensions. In `order`, a leading minus sorts descending."""
    return (
        Caller(spark, location, groups)
        .view(view)
        .query(by or [], measures, where, order=order or by or [])
    )


def describe_view(
    spark: SparkSession,
    location: str,
    view: str = "finance",
    groups: list[str] | None = None,
) -> DataFrame:
    """List a metric view's dimensions and measures with their definitions and comments."""
    return Caller(spark, location, groups).view(view).describe()


def define_view(
    spark: SparkSession, schema: str, name: str, yaml_file: str
) -> DataFrame:
    """Register a metric view from a YAML file in a schema and return its ungrouped measures."""
    view = MetricRegistry(spark, schema).store(
        name, Path(yaml_file).read_text(encoding="utf-8")
    )
    return view.query([], view.measure_names)


def load_feeds(spark: SparkSession, schema: str, landing: str) -> DataFrame:
    """Overwrite the bronze tables with the CSV feeds in a landing directory and return the per-file audit."""
    db = Schema(spark, schema)
    feeds.load_feeds(db, landing)
    return db.read(feeds.AUDIT)


def load_new_claim_files(
    spark: SparkSession, schema: str, landing: str, load_run: int
) -> DataFrame:
    """Append new claim files from a landing directory and return this run's row count per file."""
    db = Schema(spark, schema)
    ingest.load_new_claim_files(db, landing, load_run)
    return (
        db.read("bronze_claims")
        .where(F.col("load_run") == load_run)
        .groupBy("file_name")
        .count()
    )


def load_remittances(spark: SparkSession, schema: str, folder: str) -> DataFrame:
    """Load a directory of 835 remittance files and return each deposit with its reconciliation status."""
    db = Schema(spark, schema)
    remittance.load_remittances(db, remittance.read_files(spark, folder))
    return db.read(remittance.DEPOSITS_TABLE)


def follow_claims(
    spark: SparkSession, schema: str, inbox: str, *, run_time: datetime
) -> DataFrame:
    """Stream new claim records from a directory into bronze and silver and return the silver table's size."""
    claims.stream_claims_via_bronze(Schema(spark, schema), inbox, run_time)
    return detail(spark, schema, "silver_claims")


def follow_kpis(spark: SparkSession, schema: str, inbox: str) -> DataFrame:
    """Update a schema's running KPIs from new claim records in a directory and return the KPIs."""
    db = Schema(spark, schema)
    kpis.follow_monthly_kpis(db, inbox, db.read("bronze_claims"))
    return kpis.read_running_kpis(db).orderBy(F.desc("service_month"), "lob")


def score_balances(spark: SparkSession, location: str, model: str) -> DataFrame:
    """Score open balances with a saved recovery model."""
    return RecoveryModel.load(spark, model).score(Layers(spark, location).balances)


def score_claims(spark: SparkSession, location: str, model: str) -> DataFrame:
    """Score claims not yet paid or denied with a saved denial risk model, highest risk first."""
    layers = Layers(spark, location)
    unadjudicated = prepare_claim_examples(layers.claims, layers.providers).where(
        F.col("was_denied").isNull()
    )
    return (
        DenialRiskModel.load(spark, model)
        .score(unadjudicated)
        .orderBy(F.desc("denial_risk"))
    )
