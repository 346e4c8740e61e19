-- Denial rates, in hundredths of a percent, of providers with ten claims in a state, with their peers' totals.
-- uses: claims
WITH rates AS (
    SELECT c.state, provider_id, provider_name, specialty, provider_tier, count(*) AS total_claims,
           round(10000 * count(*) FILTER (claim_status = 'DENIED') / count(*)) AS rate
    FROM claims c JOIN bronze_providers USING (provider_id)
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT *, sum(rate) OVER peers AS peer_sum, count(*) OVER peers AS peer_count
FROM rates
WINDOW peers AS (PARTITION BY state, specialty)
