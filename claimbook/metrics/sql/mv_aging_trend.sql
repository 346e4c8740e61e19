-- uses: finance_rows
SELECT service_month, aging_bucket, count(*) AS record_count, sum(balance_cents) / 100 AS total_ar_balance
FROM finance_rows
WHERE lob = 'MA' AND service_year = 2024
GROUP BY service_month, aging_bucket
