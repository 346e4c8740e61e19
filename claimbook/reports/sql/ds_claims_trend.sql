-- uses: claims
SELECT service_month, lob, count(*) AS total_claims,
       count(*) FILTER (claim_status = 'DENIED') AS denied_claims,
       count(*) FILTER (claim_status = 'PAID') AS paid_claims,
       round(sum(billed_cents) / 100) AS total_billed, round(sum(paid_cents) / 100) AS total_collected,
       round(10000 * denied_claims / total_claims) / 100 AS denial_rate_pct,
       round(10000 * sum(paid_cents) / sum(billed_cents)) / 100 AS collection_rate_pct
FROM claims
WHERE service_month >= DATE '2024-01-01'
GROUP BY service_month, lob
