"""Provider scorecards and peer group rankings.

Each report aggregates claims to provider level and checkpoints the result, since ranks and peer means reuse it.
Both avoid a window over providers because partitioning by state or specialty can be heavily skewed.
Ranks and means are computed from the rounded rates so they are consistent with the reported values.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.claims import collection_rate_pct, denial_rate_pct
from claimbook.functions.dates import in_years
from claimbook.functions.exact import decimals_to_doubles, ratio
from claimbook.functions.series import label_by_threshold
from claimbook.operators.joins import lookup_join
from claimbook.operators.ranking import with_ranks
from claimbook.periods import REPORT_YEAR
from claimbook.scratch import checkpoint_dataframe

TOP_QUARTILE = Decimal("0.25")

_STATE_RANK_COLUMNS = (
    "state",
    "provider_id",
    "provider_name",
    "specialty",
    "provider_tier",
    "total_claims",
    "denial_rate_pct",
)


def provider_rank_in_state(
    claims: DataFrame, providers: DataFrame, min_claims: int = 10, max_rank: int = 3
) -> DataFrame:
    """Return the providers with the highest denial rates in each state, including ties, with the state-specialty mean."""
    rates = _provider_rates(claims, providers, min_claims, ["state"])
    ranked = with_ranks(
        rates, ["state"], {"denial_rank_in_state": -F.col("denial_rate_pct")}
    )
    report = (
        _with_peer_totals(ranked, rates, ["state", "specialty"])
        .where(F.col("denial_rank_in_state") <= max_rank)
        .select(
            *_STATE_RANK_COLUMNS,
            "denial_rank_in_state",
            _peer_mean().alias("state_specialty_avg_denial_rate"),
        )
    )
    return decimals_to_doubles(report).orderBy(
        "state", "denial_rank_in_state", "provider_id"
    )


def provider_peer_deviation(
    claims: DataFrame,
    providers: DataFrame,
    min_claims: int = 10,
    margin: Decimal = Decimal(2),
) -> DataFrame:
    """Compare each provider's denial rate with the mean for its state and specialty.

    Providers more than `margin` percentage points above the mean are flagged as outliers.
    """
    rates = _provider_rates(claims, providers, min_claims, ["state"])
    is_outlier = _scaled_peer_deviation() > F.col("peer_count") * margin
    report = _with_peer_totals(rates, rates, ["state", "specialty"]).select(
        *_STATE_RANK_COLUMNS,
        _peer_mean().alias("state_specialty_avg_denial_rate"),
        _peer_deviation().alias("deviation_from_peer_avg"),
        F.when(is_outlier, "outlier")
        .otherwise("within_range")
        .alias("peer_comparison"),
    )
    return decimals_to_doubles(report).orderBy(
        F.desc("deviation_from_peer_avg"), "state", "provider_id"
    )


def provider_scorecard(
    claims: DataFrame,
    providers: DataFrame,
    min_claims: int = 20,
    max_position: Decimal = TOP_QUARTILE,
) -> DataFrame:
    """Return each specialty's top providers by mean rank across denial rate, collection rate and claim volume.

    A provider's position is its mean rank divided by the peer group size. It is not a percentile, so the top
    tier may contain fewer than 25% of providers. Set `max_position` to 1 to include all four tiers.
    """
    report = _top_ranked_providers(claims, providers, min_claims, max_position).select(
        "specialty",
        "provider_id",
        "provider_name",
        "provider_tier",
        "is_network",
        "total_claims",
        "denial_rate_pct",
        "collection_rate_pct",
        "denial_rank",
        "collection_rank",
        "volume_rank",
        "composite_score",
        F.col("peer_count").alias("specialty_provider_count"),
        F.greatest(F.ceil(F.col("position") * 4), F.lit(1))
        .cast("int")
        .alias("performance_tier"),
    )
    return decimals_to_doubles(report).orderBy(
        "specialty", "composite_score", "provider_id"
    )


def top_out_of_network_providers(
    claims: DataFrame,
    providers: DataFrame,
    min_claims: int = 20,
    max_position: Decimal = TOP_QUARTILE,
) -> DataFrame:
    """Return top-ranked out-of-network providers as contracting leads, comparing denial rates with the specialty mean."""
    deviation = F.col("deviation")
    deviation_label = F.concat(
        F.when(deviation >= 0, "+").otherwise(""),
        deviation.cast("string"),
        F.lit(" ppts"),
    )
    report = (
        _top_ranked_providers(claims, providers, min_claims, max_position)
        .where(~F.col("is_network"))
        .withColumn("deviation", _peer_deviation())
        .select(
            "specialty",
            "provider_id",
            "provider_name",
            "total_claims",
            "denial_rate_pct",
            "composite_score",
            deviation_label.alias("denial_vs_specialty"),
        )
    )
    return decimals_to_doubles(report).orderBy(
        "specialty", "composite_score", "provider_id"
    )


def provider_scorecard_yoy(
    claims: DataFrame,
    providers: DataFrame,
    first_year: int = REPORT_YEAR,
    min_claims: int = 20,
) -> DataFrame:
    """Compare composite scores between `first_year` and the next year for providers that meet `min_claims` in either."""
    years = (first_year, first_year + 1)
    period_claims = claims.where(in_years("service_month", *years)).withColumn(
        "year", F.year("service_month")
    )
    scores = _with_scores(
        _provider_rates(period_claims, providers, min_claims, ["year"]),
        ["specialty", "year"],
    )
    pivot_exprs = [
        F.max(F.when(F.col("year") == year, F.col(column))).alias(f"{prefix}_{year}")
        for prefix, column in (
            ("score", "composite_score"),
            ("denial_rate", "denial_rate_pct"),
        )
        for year in years
    ]
    prior_score, current_score = (F.col(f"score_{year}") for year in years)
    trend = (
        F.when(prior_score.isNull(), "new")
        .when(current_score.isNull(), "no_data")
        .otherwise(
            label_by_threshold(
                current_score - prior_score, 0, "worsened", "improved", "flat"
            )
        )
    )
    report = scores.groupBy("provider_id", "provider_name", "specialty").agg(
        *pivot_exprs
    )
    return decimals_to_doubles(report.withColumn("yoy_trend", trend)).orderBy(
        "specialty", F.coalesce(prior_score, current_score), "provider_id"
    )


def _provider_rates(
    claims: DataFrame,
    providers: DataFrame,
    min_claims: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    rates = claims.groupBy(*group_cols, "provider_id").agg(
        F.count("*").alias("total_claims"),
        denial_rate_pct().alias("denial_rate_pct"),
        collection_rate_pct().alias("collection_rate_pct"),
    )
    provider_attrs = providers.select(
        "provider_id", "provider_name", "specialty", "provider_tier", "is_network"
    )
    return checkpoint_dataframe(
        rates.where(F.col("total_claims") >= min_claims).join(
            provider_attrs, "provider_id"
        )
    )


def _with_scores(rates: DataFrame, peer_group_cols: Sequence[str]) -> DataFrame:
    rank_sort_keys = {
        "denial_rank": F.col("denial_rate_pct"),
        "collection_rank": -F.col("collection_rate_pct"),
        "volume_rank": -F.col("total_claims"),
    }
    return (
        with_ranks(rates, peer_group_cols, rank_sort_keys)
        .withColumn(
            "rank_sum", sum(F.col(rank_col).cast("long") for rank_col in rank_sort_keys)
        )
        .withColumn("composite_score", ratio("rank_sum", F.lit(3), 2))
    )


def _top_ranked_providers(
    claims: DataFrame, providers: DataFrame, min_claims: int, max_position: Decimal
) -> DataFrame:
    rates = _provider_rates(claims, providers, min_claims)
    return (
        _with_peer_totals(_with_scores(rates, ["specialty"]), rates, ["specialty"])
        .withColumn("position", ratio("rank_sum", F.col("peer_count") * 3, 4))
        .where(F.col("position") <= max_position)
    )


def _with_peer_totals(
    df: DataFrame, rates: DataFrame, peer_group_cols: Sequence[str]
) -> DataFrame:
    totals = rates.groupBy(*peer_group_cols).agg(
        F.count("*").alias("peer_count"), F.sum("denial_rate_pct").alias("peer_sum")
    )
    return lookup_join(df, totals, peer_group_cols, match_nulls=True)


def _peer_mean() -> Column:
    return ratio("peer_sum", "peer_count", 2)


def _scaled_peer_deviation() -> Column:
    """Return the denial rate's deviation from the peer mean, scaled by the peer count to avoid inexact division."""
    return F.col("denial_rate_pct") * F.col("peer_count") - F.col("peer_sum")


def _peer_deviation() -> Column:
    return ratio(_scaled_peer_deviation(), "peer_count", 2)
