-- uses: claims
SELECT lob, service_month, count(*) AS total_claims,
       round(sum(billed_cents) / 100) AS total_billed, round(sum(paid_cents) / 100) AS total_collected,
       round((sum(billed_cents) - sum(paid_cents)) / 100) AS revenue_gap,
       round(10000 * sum(paid_cents) / sum(billed_cents)) / 100 AS collection_rate_pct
FROM claims
WHERE service_month >= DATE '2024-01-01'
GROUP BY lob, service_month
