-- uses: finance_rows
SELECT state, lob, round(10000 * count(*) FILTER (denial_related) / count(*)) / 100 AS denial_rate_pct,
       round(10000 * sum(paid_cents) / sum(billed_cents)) / 100 AS collection_rate_pct,
       sum(balance_cents) / 100 AS total_ar_balance,
       round(sum(score_units) / count(score_units)) / 10000 AS avg_recovery_score, count(*) AS claim_count
FROM finance_rows
WHERE service_year = 2024
GROUP BY state, lob
