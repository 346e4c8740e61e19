-- Providers with twenty claims, ranked within their specialty, with rates in hundredths of a percent.
-- uses: claims
WITH rates AS (
    SELECT specialty, provider_id, provider_name, provider_tier, is_network, count(*) AS total_claims,
           round(10000 * count(*) FILTER (claim_status = 'DENIED') / count(*)) AS denied,
           round(10000 * sum(paid_cents) / sum(billed_cents)) AS collected
    FROM claims JOIN bronze_providers USING (provider_id)
    GROUP BY ALL
    HAVING count(*) >= 20
), ranked AS (
    SELECT *,
           (rank() OVER (peers ORDER BY denied))::INTEGER AS denial_rank,
           (rank() OVER (peers ORDER BY collected DESC NULLS LAST))::INTEGER AS collection_rank,
           (rank() OVER (peers ORDER BY total_claims DESC))::INTEGER AS volume_rank,
           count(*) OVER peers AS peer_count, sum(denied) OVER peers AS peer_sum
    FROM rates
    WINDOW peers AS (PARTITION BY specialty)
)
SELECT *, (denial_rank + collection_rank + volume_rank)::BIGINT AS rank_sum,
       round(100 * rank_sum / 3) / 100 AS composite_score, round(10000 * rank_sum / (3 * peer_count)) AS standing,
       CASE WHEN standing <= 2500 THEN 1 WHEN standing <= 5000 THEN 2 WHEN standing <= 7500 THEN 3 ELSE 4 END
           AS performance_tier
FROM ranked
