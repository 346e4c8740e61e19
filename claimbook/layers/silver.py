"""Silver layer transformations: cleaned claims and denials, deduplicated to one row per claim."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.functions.claims import has_invalid_amount, is_valid_record
from claimbook.functions.codes import standard_code
from claimbook.functions.dates import iso_date, iso_or_us_date, timestamp_ntz_lit
from claimbook.operators.dedupe import latest_per_key_wide, latest_per_key
from claimbook.operators.joins import lookup_join

PROVIDER_COLUMNS = ("provider_tier", "specialty", "is_network")
REASON_COLUMNS = ("carc_code", "denial_description", "recommended_action")
CODE_COLUMNS = ("claim_status", "lob", "state")


def current_claims(records: DataFrame) -> DataFrame:
    """Return the latest valid record per claim, filtering first so an invalid record never supersedes a valid one."""
    return latest_per_key(records.where(is_valid_record()), ["claim_id"], "record_seq")


def with_claim_dates(records: DataFrame) -> DataFrame:
    """Add the parsed service and submit dates, the service month and the days from service to submission."""
    service_date = F.col("service_date_dt")
    submit_date = F.col("submit_date_dt")
    return records.withColumns(
        {
            "service_date_dt": iso_date(F.col("service_date")),
            "submit_date_dt": iso_date(F.col("submit_date")),
        }
    ).withColumns(
        {
            "service_month": F.trunc(service_date, "month"),
            "days_to_submit": F.datediff(submit_date, service_date),
        }
    )


def with_provider(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Add the provider's tier, specialty and network status; null for an unknown provider."""
    return lookup_join(
        claims, providers.select("provider_id", *PROVIDER_COLUMNS), ["provider_id"]
    )


def silver_claims(
    records: DataFrame, providers: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the latest valid claims with all bronze columns, enriched with provider attributes and parsed dates.

    The providers table grows with the claims and becomes too large to broadcast. A shuffle hash join shuffles
    the claims once at any scale and avoids sorting wide rows, which could spill to disk.
    """
    claims = latest_per_key_wide(
        records.where(is_valid_record()), ["claim_id"], "record_seq"
    )
    enriched = with_provider(claims, providers.hint("shuffle_hash"))
    return with_claim_dates(enriched).withColumn(
        "silver_load_ts", timestamp_ntz_lit(run_time)
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the records `current_claims` drops, with the reason, dropped row count and retained `record_seq`."""
    claims_with_rejects = (
        records.where(F.col("claim_id").isNotNull())
        .groupBy("claim_id")
        .agg(
            F.count("*").alias("rows"),
            F.max(F.when(is_valid_record(), F.col("record_seq"))).alias(
                "kept_record_seq"
            ),
        )
        .where((F.col("rows") > 1) | F.col("kept_record_seq").isNull())
    )
    record_counts = (
        lookup_join(records, claims_with_rejects, ["claim_id"])
        .where(F.col("claim_id").isNull() | F.col("rows").isNotNull())
        .groupBy("record_seq", "claim_id", "billed_amount", "kept_record_seq")
        .count()
    )
    is_kept = F.col("record_seq").eqNullSafe(F.col("kept_record_seq"))
    reason = (
        F.when(F.col("claim_id").isNull(), "missing_claim_id")
        .when(has_invalid_amount(), "invalid_amount")
        .when(is_kept, "repeated")
        .otherwise("superseded")
    )
    return record_counts.select(
        "record_seq",
        "claim_id",
        "billed_amount",
        reason.alias("reason"),
        (F.col("count") - is_kept.cast("long")).alias("dropped_rows"),
        "kept_record_seq",
    ).where(F.col("dropped_rows") > 0)


def standardize_codes_and_dates(claims: DataFrame) -> DataFrame:
    """Normalize case and whitespace in claim codes, and parse dates in ISO or US format."""
    codes_unchanged = F.array(*map(standard_code, map(F.col, CODE_COLUMNS))).eqNullSafe(
        F.array(*CODE_COLUMNS)
    )
    return claims.select(
        "claim_id",
        *[standard_code(F.col(name)).alias(name) for name in CODE_COLUMNS],
        iso_or_us_date(F.col("service_date")).alias("service_date_dt"),
        iso_or_us_date(F.col("submit_date")).alias("submit_date_dt"),
        (~codes_unchanged).alias("codes_changed"),
    )


def claim_deltas(
    claims: DataFrame, updates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return weighted rows for aggregating the totals of `claims` and the deltas from upserting `updates`.

    Both inputs must have one row per claim. Each existing claim emits its `columns` with `weight` 0. An update for
    a new claim or with a higher `record_seq` emits weight 1, and any row it supersedes is emitted again with -1.
    """
    existing = claims.select(
        "claim_id",
        F.col("record_seq").alias("stored_seq"),
        F.struct(*columns).alias("stored"),
    )
    should_upsert = F.isnull("stored_seq") | (F.col("record_seq") > F.col("stored_seq"))
    weighted_rows = F.array(
        F.col("stored").withField("weight", F.lit(0)),
        F.when(should_upsert, F.col("stored").withField("weight", F.lit(-1))),
        F.when(should_upsert, F.struct(*columns, F.lit(1).alias("weight"))),
    )
    return (
        existing.join(updates, "claim_id", "full")
        .select(F.inline(weighted_rows))
        .where(F.isnotnull("weight"))
    )


def latest_notices(notices: DataFrame) -> DataFrame:
    """Return the latest raw denial notice per claim."""
    return latest_per_key(notices, ["claim_id"], "denial_id")


def current_denials(notices: DataFrame) -> DataFrame:
    """Return the latest denial per claim with parsed dates. Even an unparseable appeal date sets `is_appealed`."""
    return latest_notices(notices).select(
        "denial_id",
        "claim_id",
        "member_id",
        "provider_id",
        iso_date(F.col("denial_date")).alias("denial_date"),
        "denial_category",
        "denial_amount",
        F.col("appeal_date").isNotNull().alias("is_appealed"),
        iso_date(F.col("appeal_date")).alias("appeal_date"),
        "appeal_outcome",
        "lob",
        "state",
    )


def silver_denials(notices: DataFrame, reason_codes: DataFrame) -> DataFrame:
    """Enrich current denials with the reason code, description and recommended action, placed after the category."""
    denials = current_denials(notices)
    insert_index = denials.columns.index("denial_category") + 1
    return lookup_join(denials, reason_codes, ["denial_category"]).select(
        *denials.columns[:insert_index],
        *REASON_COLUMNS,
        *denials.columns[insert_index:],
    )
