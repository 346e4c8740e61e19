-- uses: finance_rows
SELECT aging_bucket, lob, count(*) AS records, sum(balance_cents) / 100 AS balance,
       sum(days_outstanding) / count(days_outstanding) AS avg_days,
       round(sum(score_units) / count(score_units)) / 10000 AS recovery_probability,
       round(sum(recoverable), 2)::DOUBLE AS expected_collectible,
       round(1000000 * round(sum(recoverable), 2) / nullif(sum(balance_cents), 0)) / 100 AS recovery_rate_pct
FROM finance_rows
GROUP BY aging_bucket, lob
