"""Entry points that validate the data at `location`, either a loaded schema or a folder of raw extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimbook.layers.access import Layers
from claimbook.layers.refresh import BRONZE_TABLES
from claimbook.layers.silver import with_claim_dates
from claimbook.operators.stacking import union_with_label
from claimbook.periods import LAST_CLOSED_MONTH
from claimbook.quality.checks import claim_checks, orphan_check, presence_check
from claimbook.scratch import checkpoint_dataframe


def dq_report(
    spark: SparkSession, location: str, month: date = LAST_CLOSED_MONTH
) -> DataFrame:
    """Check the bronze tables and the raw and cleaned claims. Pass the result to `enforce` to gate on it."""
    layers = Layers(spark, location)
    presence_results = {
        name: presence_check(layers.raw(name)) for name in BRONZE_TABLES
    }
    claim_results = {
        "bronze_claims": claim_checks(with_claim_dates(layers.records), month),
        "silver_claims": claim_checks(layers.claims, month),
    }
    return union_with_label("table_name", presence_results).union(
        union_with_label("table_name", claim_results)
    )


def dq_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Check referential integrity from balances and denials to claims, and from claims to members and providers."""
    layers = Layers(spark, location)
    claims = checkpoint_dataframe(
        layers.claims.select("claim_id", "member_id", "provider_id")
    )
    orphan_results = {
        "ar_to_claim": orphan_check(layers.balances, claims, "claim_id"),
        "denial_to_claim": orphan_check(layers.denials, claims, "claim_id"),
        "claim_to_member": orphan_check(claims, layers.members, "member_id"),
        "claim_to_provider": orphan_check(claims, layers.providers, "provider_id"),
    }
    return union_with_label("relation", orphan_results)
