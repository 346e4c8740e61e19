-- uses: claims
SELECT specialty, count(*) AS total_claims, count(*) FILTER (claim_status = 'DENIED') AS denied_claims,
       round(10000 * denied_claims / total_claims) / 100 AS denial_rate_pct,
       round(sum(billed_cents) / 100) AS total_billed,
       round(10000 * sum(paid_cents) / sum(billed_cents)) / 100 AS collection_rate_pct
FROM claims JOIN bronze_providers USING (provider_id)
GROUP BY specialty
