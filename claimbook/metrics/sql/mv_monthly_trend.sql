-- uses: finance_rows
SELECT service_month, round(10000 * count(*) FILTER (denial_related) / count(*)) / 100 AS denial_rate_pct,
       round(10000 * sum(paid_cents) / sum(billed_cents)) / 100 AS collection_rate_pct,
       sum(balance_cents) / 100 AS ar_balance, count(*) AS open_claims
FROM finance_rows
WHERE service_month >= DATE '2024-01-01'
GROUP BY service_month
