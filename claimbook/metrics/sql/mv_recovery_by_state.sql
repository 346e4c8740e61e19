-- uses: balances
SELECT state, sum(balance_cents) / 100 AS total_ar_balance,
       round(sum(recoverable), 2)::DOUBLE AS net_recoverable_amount,
       round(100000 * round(sum(recoverable), 2) / nullif(sum(balance_cents), 0)) / 10 AS recovery_pct
FROM balances
GROUP BY state
