-- uses: claims_after_batch
SELECT service_month, lob, count(*) AS total_claims,
       count(*) FILTER (claim_status = 'PAID') AS paid_claims,
       count(*) FILTER (claim_status = 'DENIED') AS denied_claims,
       round(sum(billed_amount))::DOUBLE AS total_billed,
       round(sum(paid_amount))::DOUBLE AS total_collected,
       round(10000 * denied_claims / total_claims) / 100 AS denial_rate_pct
FROM claims_after_batch
WHERE service_month = DATE '2025-06-01'
GROUP BY service_month, lob
