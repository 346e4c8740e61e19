-- uses: finance_rows
SELECT lob, aging_bucket, sum(balance_cents) / 100 AS total_ar_balance
FROM finance_rows
WHERE lob = 'MA' AND aging_bucket = '0-30'
GROUP BY lob, aging_bucket
