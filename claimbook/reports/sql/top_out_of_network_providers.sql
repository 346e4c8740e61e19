-- uses: scored_providers
SELECT specialty, provider_id, provider_name, total_claims, denied / 100 AS denial_rate_pct, composite_score,
       printf('%+.2f ppts', round((denied * peer_count - peer_sum) / peer_count)::BIGINT / 100) AS denial_vs_specialty
FROM scored_providers
WHERE performance_tier = 1 AND NOT is_network
