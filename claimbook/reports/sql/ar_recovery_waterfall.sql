-- uses: balances
WITH buckets AS (
    SELECT aging_bucket, bucket_sort, lob, count(*) AS record_count, sum(balance_cents) AS owed,
           round(sum(score_units) / count(score_units)) / 10000 AS avg_recovery_score,
           round(100 * sum(recoverable))::HUGEINT AS kept,
           round(100 * sum(balance_amount - recoverable))::HUGEINT AS lost
    FROM balances
    GROUP BY ALL
), running AS (
    SELECT *, sum(kept) OVER (PARTITION BY lob ORDER BY bucket_sort NULLS FIRST) AS kept_so_far,
           sum(owed) OVER (PARTITION BY lob) AS owed_by_line
    FROM buckets
)
SELECT aging_bucket, lob, record_count, owed / 100 AS total_balance, avg_recovery_score,
       kept / 100 AS expected_collections, lost / 100 AS expected_writeoff,
       kept_so_far / 100 AS cumulative_expected_collections,
       round(10000 * kept_so_far / nullif(owed_by_line, 0))::BIGINT / 100 AS cumulative_recovery_pct_of_ar,
       round(10000 * kept / nullif(owed, 0))::BIGINT / 100 AS bucket_recovery_pct
FROM running
