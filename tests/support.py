"""Test helpers for building small inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from itertools import count

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from claimbook.layers.silver import with_claim_dates
from claimbook.sources.extracts import SCHEMAS

PAYLOAD_BYTES = 1024

_id_counter = count(1)


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. Missing values become null; decimals may be numbers or strings."""
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    dict_rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    typed_rows = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in dict_rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_dataframe(spark, schema, rows):
    """Build a DataFrame from rows. `schema` is an extract name or a DDL string."""
    schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_extracts(folder, **tables):
    """Write each named extract as a Parquet file and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def record(claim_id="", **overrides):
    """Build a valid, paid claim record with a unique sequence number and, unless provided, a unique claim ID."""
    record_seq = next(_id_counter)
    defaults = {
        "claim_id": f"C{record_seq}" if claim_id == "" else claim_id,
        "provider_id": "P1",
        "service_date": "2024-01-15",
        "submit_date": "2024-01-20",
        "billed_amount": 100,
        "paid_amount": 80,
        "claim_status": "PAID",
        "lob": "MA",
        "state": "AZ",
        "record_seq": record_seq,
    }
    return defaults | overrides


def records(total, denied=0, **overrides):
    """Build records for `total` distinct claims, of which the first `denied` are denied."""
    return [
        record(**{"claim_status": "DENIED" if index < denied else "PAID"} | overrides)
        for index in range(total)
    ]


def make_large_records(spark, claim_range, first_seq=0):
    """Build one record per claim in `claim_range`, over six months, with a pseudorandom `PAYLOAD_BYTES`-byte member ID."""
    claim_number = F.col("id")
    generated_columns = {
        "claim_id": F.concat(F.lit("C"), claim_number),
        "member_id": F.concat(
            *[
                F.sha2(F.concat(claim_number, F.lit(f"/{part}")), 512)
                for part in range(PAYLOAD_BYTES // 128)
            ]
        ),
        "service_date": F.format_string("2025-%02d-15", claim_number % 6 + 1),
        "record_seq": claim_number + first_seq,
    }
    defaults = record()
    default_columns = {
        field.name: F.lit(defaults.get(field.name)).cast(field.dataType)
        for field in SCHEMAS["bronze_claims"]
    }
    return (
        spark.range(claim_range.start, claim_range.stop, claim_range.step, 2)
        .withColumns(default_columns | generated_columns)
        .drop("id")
    )


def claims_frame(spark, rows):
    """Build the claims DataFrame that reports expect from records already deduplicated by claim."""
    return with_claim_dates(make_dataframe(spark, "bronze_claims", rows))


def claim_line(claim_id, billed="10.00"):
    """Return a CSV line for the claims feed."""
    return f"{claim_id},M1,P1,DME,2025-07-01,2025-07-02,{billed},,,,PAID,,MA,AZ"


def write_landing_file(landing_dir, feed, file_name, lines, line_separator="\n"):
    """Write an uncompressed file to a feed's landing folder."""
    feed_dir = landing_dir / f"feed={feed}"
    feed_dir.mkdir(parents=True, exist_ok=True)
    (feed_dir / file_name).write_bytes(line_separator.join(lines).encode())


def collect_tuples(df, *columns):
    """Collect rows as tuples in order, optionally selecting only `columns`."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(df, *columns):
    """Collect rows into a Counter for order-insensitive comparison, optionally selecting only `columns`."""
    return Counter(collect_tuples(df, *columns))


def values(df, column):
    """Collect one column's values in row order."""
    return [row[column] for row in df.collect()]


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def max_rows_per_file(df):
    """Return the highest row count among the files backing `df`, as a proxy for the most rows written by one task."""
    return df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]


def measure_shuffle_bytes(spark, action):
    """Return the shuffle bytes written by a local session while `action` runs."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def run_duckdb_sql(query, location):
    """Run a DuckDB query over the extracts at `location` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{location}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, query, location):
    """Assert that `df` has the same columns, types and rows as the DuckDB query result. Doubles must match exactly."""
    actual = df.toArrow()
    expected = run_duckdb_sql(query, location)
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    actual_rows, expected_rows = (
        Counter(zip(*table.select(df.columns).to_pydict().values()))
        for table in (actual, expected)
    )
    unexpected, missing = (
        sorted(rows, key=repr)[:3]
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert (
        not unexpected and not missing
    ), f"{df.columns}\nsurplus: {unexpected}\nmissing: {missing}"
