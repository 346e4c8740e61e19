-- Open balances with their bucket, their amount in cents and their score in ten-thousandths.
WITH numbered AS (
    SELECT *,
           CASE WHEN days_outstanding IS NOT NULL
                THEN least(greatest(ceil(days_outstanding / 30), 1), 5)::INTEGER END AS bucket_sort
    FROM ar_balances
)
SELECT *,
       ['0-30', '31-60', '61-90', '91-120', '120+'][bucket_sort] AS aging_bucket,
       (balance_amount::DECIMAL(38, 2) * 100)::HUGEINT AS balance_cents,
       (recovery_score * 10000)::BIGINT AS score_units,
       balance_amount::DECIMAL(30, 2) * recovery_score AS recoverable
FROM numbered
