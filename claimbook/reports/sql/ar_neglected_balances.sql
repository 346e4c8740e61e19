-- uses: balances
WITH debits AS (
    SELECT *, (regexp_full_match(last_worked_date, '\d{4}-\d\d-\d\d')
               AND try_cast(last_worked_date AS DATE) >= DATE '2025-07-01' - 30) IS NOT TRUE AS is_neglected
    FROM balances
    WHERE balance_amount > 0
)
SELECT state, aging_bucket, count(*) AS record_count, count(*) FILTER (is_neglected) AS neglected_count,
       round(10000 * neglected_count / record_count) / 100 AS neglected_pct,
       coalesce(round(sum(recoverable) FILTER (is_neglected), 2), 0)::DOUBLE AS neglected_recoverable
FROM debits
GROUP BY state, aging_bucket
