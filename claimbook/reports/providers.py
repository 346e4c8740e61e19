"""Provider volume, network coverage and write-offs.

Claims are aggregated by provider before joining the provider table, so high-volume providers do not
skew the join.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimbook.functions.claims import DENIED, count_status, denial_rate_pct, has_status
from claimbook.functions.exact import decimals_to_doubles, mean, percent, total
from claimbook.operators.joins import lookup_join
from claimbook.scratch import stage_as_parquet


def top_providers(
    claims: DataFrame, providers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top providers by billed amount, with their denial rates. Unknown providers are excluded."""
    totals = claims.groupBy("provider_id").agg(
        F.count("*").alias("claim_count"),
        total("billed_amount").alias("total_billed"),
        total("paid_amount").alias("total_paid"),
        mean("billed_amount", 2).alias("avg_billed_per_claim"),
        denial_rate_pct().alias("denial_rate_pct"),
    )
    profiles = providers.select(
        "provider_id", "provider_name", "specialty", "provider_tier", "is_network"
    )
    return decimals_to_doubles(
        profiles.join(totals, "provider_id")
        .orderBy(F.desc("total_billed"), "provider_id")
        .limit(top_n)
    )


def specialty_rates(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute denial and collection rates by specialty for known providers, highest denial rate first."""
    totals = claims.groupBy("provider_id").agg(
        F.count("*").alias("claims"),
        count_status(DENIED).alias("denied"),
        F.sum("billed_amount").alias("billed"),
        F.sum("paid_amount").alias("paid"),
    )
    report = (
        totals.join(providers, "provider_id")
        .groupBy("specialty")
        .agg(
            F.sum("claims").alias("total_claims"),
            F.sum("denied").alias("denied_claims"),
            percent(F.sum("denied"), F.sum("claims")).alias("denial_rate_pct"),
            total("billed").alias("total_billed"),
            percent(F.sum("paid"), F.sum("billed")).alias("collection_rate_pct"),
        )
    )
    return decimals_to_doubles(report).orderBy(F.desc("denial_rate_pct"), "specialty")


def network_mix(providers: DataFrame) -> DataFrame:
    """Compute provider counts and in-network share by specialty. A null status is neither in nor out of network."""
    report = providers.groupBy("specialty").agg(
        F.count("*").alias("provider_count"),
        F.count_if("is_network").alias("in_network_count"),
        F.count_if(~F.col("is_network")).alias("out_of_network_count"),
        percent(F.count_if("is_network"), F.count("*"), 1).alias("in_network_pct"),
    )
    return decimals_to_doubles(report).orderBy(F.desc("provider_count"), "specialty")


def out_of_network_by_state(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute each state's share of claims from out-of-network providers, highest first."""
    in_network_count = F.sum(F.when(F.col("is_network"), F.col("count")).otherwise(0))
    out_of_network_count = F.sum(
        F.when(~F.col("is_network"), F.col("count")).otherwise(0)
    )
    report = (
        claims.groupBy("state", "provider_id")
        .count()
        .join(providers.select("provider_id", "is_network"), "provider_id")
        .groupBy("state")
        .agg(
            F.sum("count").alias("total_claims"),
            out_of_network_count.alias("oon_claims"),
            percent(out_of_network_count, F.sum("count")).alias("oon_pct"),
            in_network_count.alias("in_network_claims"),
        )
    )
    return decimals_to_doubles(report).orderBy(F.desc("oon_pct"), "state")


def provider_write_off_rate(
    claims: DataFrame,
    providers: DataFrame,
    denials: DataFrame,
    as_of: date,
    lookback_months: int = 6,
    min_claims: int = 10,
    top_n: int = 20,
) -> DataFrame:
    """Return the providers with the highest share of recent claims that were denied and never appealed.

    A denied claim without a denial notice does not count as a write-off, since its appeal status is unknown.
    """
    unappealed = denials.where(~F.col("is_appealed")).select(
        "claim_id", F.lit(True).alias("is_abandoned")
    )
    write_off_count = F.count_if(has_status(DENIED) & F.col("is_abandoned"))
    totals = (
        claims.where(
            F.col("service_month") >= F.add_months(F.lit(as_of), -lookback_months)
        )
        .join(unappealed, "claim_id", "left")
        .groupBy("provider_id")
        .agg(
            F.count("*").alias("total_claims"),
            count_status(DENIED).alias("denied_claims"),
            write_off_count.alias("written_off_claims"),
            percent(write_off_count, F.count("*")).alias("write_off_rate_pct"),
        )
        .where(F.col("total_claims") >= min_claims)
    )
    report = providers.select("provider_id", "provider_name", "specialty").join(
        totals, "provider_id"
    )
    return decimals_to_doubles(
        report.orderBy(F.desc("write_off_rate_pct"), "provider_id").limit(top_n)
    )


def network_status_at_service(
    claims: DataFrame, rosters: DataFrame, providers: DataFrame
) -> DataFrame:
    """Look up each claim's provider tier and network status in the roster effective on its service date.

    This as-of join is implemented as an equi-join by exploding each roster's date range into a calendar
    table. The calendar is staged so that Spark broadcasts it only if its actual size allows. Service dates
    after the latest roster date are clamped to that date.
    """
    roster_dates = rosters.select("roster_date").distinct()
    last_day = F.coalesce(
        F.lead("roster_date").over(Window.orderBy("roster_date")) - 1, "roster_date"
    )
    calendar = roster_dates.withColumn("last_day", last_day).select(
        F.explode(F.sequence("roster_date", "last_day")).alias("day"), "roster_date"
    )
    max_date = rosters.agg(F.max("roster_date")).scalar()
    service_date = F.col("service_date_dt")
    claim_dates = claims.select(
        "claim_id",
        "provider_id",
        F.when(service_date > max_date, max_date).otherwise(service_date).alias("day"),
    )

    status_history = rosters.select(
        "provider_id",
        "roster_date",
        F.col("provider_tier").alias("tier_at_service"),
        F.col("is_network").alias("network_at_service"),
    )
    current_status = providers.select(
        "provider_id", F.col("is_network").alias("network_now")
    )
    claim_rosters = lookup_join(claim_dates, stage_as_parquet(calendar), ["day"]).drop(
        "day"
    )
    enriched = lookup_join(
        lookup_join(claim_rosters, status_history, ["provider_id", "roster_date"]),
        current_status,
        ["provider_id"],
    )
    network_changed = F.col("network_at_service") != F.col("network_now")
    return enriched.withColumn(
        "network_changed", F.coalesce(network_changed, F.lit(False))
    )
