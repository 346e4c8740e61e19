-- uses: scored_providers
SELECT specialty, provider_id, provider_name, provider_tier, is_network, total_claims,
       denied / 100 AS denial_rate_pct, collected / 100 AS collection_rate_pct,
       denial_rank, collection_rank, volume_rank, composite_score,
       peer_count AS specialty_provider_count, performance_tier
FROM scored_providers
