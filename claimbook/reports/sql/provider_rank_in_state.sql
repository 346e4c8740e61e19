-- uses: state_provider_rates
SELECT * EXCLUDE (rate, peer_sum, peer_count), rate / 100 AS denial_rate_pct,
       (rank() OVER (PARTITION BY state ORDER BY rate DESC))::INTEGER AS denial_rank_in_state,
       round(peer_sum / peer_count) / 100 AS state_specialty_avg_denial_rate
FROM state_provider_rates
QUALIFY denial_rank_in_state <= 3
