-- uses: balances
WITH lines AS (
    SELECT lob, coalesce(round(100 * sum(balance_amount - recoverable)), 0)::HUGEINT AS lost,
           coalesce(round(100 * sum(balance_amount - recoverable) FILTER (days_outstanding > 120)), 0)::HUGEINT
               AS oldest
    FROM balances
    GROUP BY lob
)
SELECT lob, lost / 100 AS expected_writeoff, oldest / 100 AS oldest_writeoff,
       round(10000 * oldest / nullif(lost, 0))::BIGINT / 100 AS concentration_pct,
       coalesce(concentration_pct > 60, false) AS is_high_concentration
FROM lines
