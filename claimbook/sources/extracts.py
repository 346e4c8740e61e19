"""Schemas and readers for the raw Parquet extracts from the billing, enrollment and ledger systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from claimbook.sources.files import Folder

TEXT = StringType()
MONEY = DecimalType(18, 2)
FRACTION = DecimalType(5, 4)


def _build_schema(*base_fields: StructField, **column_types: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


CLAIM_FIELDS = _build_schema(
    claim_id=TEXT,
    member_id=TEXT,
    provider_id=TEXT,
    claim_type=TEXT,
    service_date=TEXT,
    submit_date=TEXT,
    billed_amount=MONEY,
    allowed_amount=MONEY,
    paid_amount=MONEY,
    member_liability=MONEY,
    claim_status=TEXT,
    denial_category=TEXT,
    lob=TEXT,
    state=TEXT,
)

SCHEMAS = {
    "bronze_claims": _build_schema(
        *CLAIM_FIELDS, record_seq=LongType(), load_timestamp=TimestampNTZType()
    ),
    "claim_batch": _build_schema(*CLAIM_FIELDS, record_seq=LongType()),
    "bronze_members": _build_schema(
        member_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        date_of_birth=TEXT,
        gender=TEXT,
        state=TEXT,
        lob=TEXT,
        plan_type=TEXT,
        enrollment_date=TEXT,
        is_active=BooleanType(),
    ),
    "bronze_providers": _build_schema(
        provider_id=TEXT,
        npi=TEXT,
        provider_name=TEXT,
        group_name=TEXT,
        specialty=TEXT,
        provider_tier=TEXT,
        state=TEXT,
        is_network=BooleanType(),
        contract_rate_pct=FRACTION,
    ),
    "provider_rosters": _build_schema(
        provider_id=TEXT,
        roster_date=DateType(),
        provider_tier=TEXT,
        is_network=BooleanType(),
        contract_rate_pct=FRACTION,
    ),
    "claim_denials": _build_schema(
        denial_id=TEXT,
        claim_id=TEXT,
        member_id=TEXT,
        provider_id=TEXT,
        denial_date=TEXT,
        denial_category=TEXT,
        denial_amount=MONEY,
        appeal_date=TEXT,
        appeal_outcome=TEXT,
        lob=TEXT,
        state=TEXT,
        resubmitted_claim_id=TEXT,
        payer_note=TEXT,
    ),
    "denial_codes": _build_schema(
        denial_category=TEXT,
        carc_code=TEXT,
        denial_description=TEXT,
        recommended_action=TEXT,
    ),
    "ar_balances": _build_schema(
        ar_id=TEXT,
        claim_id=TEXT,
        member_id=TEXT,
        provider_id=TEXT,
        service_date=TEXT,
        balance_amount=MONEY,
        lob=TEXT,
        state=TEXT,
        days_outstanding=LongType(),
        recovery_score=FRACTION,
        last_worked_date=TEXT,
    ),
    "ar_closed": _build_schema(
        ar_id=TEXT,
        claim_id=TEXT,
        provider_id=TEXT,
        balance_amount=MONEY,
        lob=TEXT,
        state=TEXT,
        days_outstanding=LongType(),
        closed_date=DateType(),
        was_collected=BooleanType(),
    ),
    "budget_lines": _build_schema(
        budget_line_id=LongType(),
        fiscal_year=IntegerType(),
        fiscal_month=IntegerType(),
        department=TEXT,
        cost_center_id=LongType(),
        budget_amount=MONEY,
    ),
    "expense_postings": _build_schema(
        posting_id=LongType(),
        fiscal_year=IntegerType(),
        fiscal_month=IntegerType(),
        department=TEXT,
        cost_center_id=LongType(),
        amount=MONEY,
        posted_at=TimestampNTZType(),
        memo=TEXT,
    ),
    "landing_lines": _build_schema(
        file_name=TEXT,
        line_no=LongType(),
        feed=TEXT,
        line_text=TEXT,
        landed_at=TimestampNTZType(),
    ),
    "remittance_files": _build_schema(
        file_id=LongType(), landed_at=TimestampNTZType(), content=TEXT
    ),
}


def read_extract(
    spark: SparkSession, location: str, name: str, keep_added_columns: bool = False
) -> DataFrame:
    """Read `<location>/<name>.parquet` (a file or directory) with its declared schema.

    Source columns that are not in the declared schema are dropped unless `keep_added_columns` is set.
    """
    path = _extract_path(spark, location, name)
    declared_schema = SCHEMAS[name]
    inferred_schema = (
        spark.read.option("mergeSchema", True).parquet(path).schema
        if keep_added_columns
        else []
    )
    added_fields = [
        field for field in inferred_schema if field.name not in declared_schema.names
    ]
    return spark.read.schema(_build_schema(*declared_schema, *added_fields)).parquet(
        path
    )


def fingerprint(spark: SparkSession, location: str, name: str) -> int:
    """Hash the extract's file metadata to detect added, removed or rewritten files without reading their contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(_extract_path(spark, location, name))
    )
    return (
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
        or 0
    )


def _extract_path(spark: SparkSession, location: str, name: str) -> str:
    if not Folder(spark, location).has(f"{name}.parquet"):
        raise FileNotFoundError(
            f"This needs the extract {name}, which is not in {location}"
        )
    return f"{location}/{name}.parquet"
