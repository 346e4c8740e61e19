-- uses: ds_ar_aging
SELECT aging_bucket, lob, record_count, total_balance, avg_recovery_score, avg_days_outstanding AS avg_days_out,
       round(10000 * total_balance / nullif(sum(total_balance) OVER (PARTITION BY aging_bucket), 0))::BIGINT / 100
           AS pct_of_bucket
FROM ds_ar_aging
WHERE aging_bucket IS NOT NULL
