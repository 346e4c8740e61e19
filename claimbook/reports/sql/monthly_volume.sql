-- uses: claims
SELECT service_month, count(*) AS claims_submitted, count(*) FILTER (claim_status = 'DENIED') AS claims_denied,
       round(sum(billed_cents) / 100) AS total_billed, round(sum(paid_cents) / 100) AS total_collected,
       round(10000 * claims_denied / claims_submitted) / 100 AS denial_rate_pct
FROM claims
GROUP BY service_month
