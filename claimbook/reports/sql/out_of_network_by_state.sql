-- uses: claims
SELECT c.state, count(*) AS total_claims, count(*) FILTER (NOT is_network) AS oon_claims,
       round(10000 * oon_claims / total_claims) / 100 AS oon_pct, count(*) FILTER (is_network) AS in_network_claims
FROM claims c JOIN bronze_providers USING (provider_id)
GROUP BY c.state
