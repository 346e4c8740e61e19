-- uses: claims_after_batch
SELECT service_month, lob, count(*) AS total_claims, count(*) FILTER (claim_status = 'DENIED') AS denied_claims,
       round(10000 * denied_claims / total_claims) / 100 AS denial_rate_pct,
       round(10000 * sum(paid_cents) / sum(billed_cents)) / 100 AS collection_rate_pct,
       denial_rate_pct NOT BETWEEN 2 AND 20 AS rate_warning
FROM claims_after_batch
WHERE service_month IS NOT NULL
GROUP BY service_month, lob
