-- uses: state_provider_rates
SELECT * EXCLUDE (rate, peer_sum, peer_count), rate / 100 AS denial_rate_pct,
       round(peer_sum / peer_count) / 100 AS state_specialty_avg_denial_rate,
       round((rate * peer_count - peer_sum) / peer_count)::BIGINT / 100 AS deviation_from_peer_avg,
       if((rate - 200) * peer_count > peer_sum, 'outlier', 'within_range') AS peer_comparison
FROM state_provider_rates
