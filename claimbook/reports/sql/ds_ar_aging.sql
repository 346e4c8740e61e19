-- uses: balances
SELECT aging_bucket, lob, count(*) AS record_count, round(sum(balance_amount))::DOUBLE AS total_balance,
       round(sum(score_units) / count(score_units)) / 10000 AS avg_recovery_score,
       round(10 * sum(days_outstanding) / count(days_outstanding))::BIGINT / 10 AS avg_days_outstanding,
       round(10000 * sum(balance_cents) / nullif(sum(sum(balance_cents)) OVER (PARTITION BY lob), 0))::BIGINT / 100
           AS pct_of_lob_total,
       bucket_sort
FROM balances
GROUP BY aging_bucket, bucket_sort, lob
