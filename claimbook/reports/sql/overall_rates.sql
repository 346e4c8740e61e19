-- uses: claims
SELECT count(*) AS total_claims,
       count(*) FILTER (claim_status = 'DENIED') AS denied_claims,
       count(*) FILTER (claim_status = 'PAID') AS paid_claims,
       count(*) FILTER (claim_status = 'PENDING') AS pending_claims,
       round(10000 * denied_claims / nullif(total_claims, 0)) / 100 AS denial_rate_pct,
       round(10000 * sum(paid_cents) / sum(billed_cents)) / 100 AS collection_rate_pct
FROM claims
