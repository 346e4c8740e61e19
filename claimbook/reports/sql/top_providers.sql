-- uses: claims
SELECT provider_id, provider_name, specialty, provider_tier, is_network, count(*) AS claim_count,
       round(sum(billed_cents) / 100) AS total_billed, round(sum(paid_cents) / 100) AS total_paid,
       round(sum(billed_cents) / count(*)) / 100 AS avg_billed_per_claim,
       round(10000 * count(*) FILTER (claim_status = 'DENIED') / count(*)) / 100 AS denial_rate_pct
FROM claims JOIN bronze_providers USING (provider_id)
GROUP BY ALL
ORDER BY total_billed DESC, provider_id
LIMIT 10
