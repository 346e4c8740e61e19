-- uses: balances
SELECT ar_id, state, claim_id, balance_amount, round(recoverable, 2)::DECIMAL(18, 2) AS net_recoverable,
       row_number() OVER worked AS priority,
       (sum(round(recoverable, 2)) OVER worked)::DECIMAL(18, 2) AS cumulative_recoverable
FROM balances
WHERE balance_amount > 0 AND recovery_score IS NOT NULL
WINDOW worked AS (PARTITION BY state ORDER BY round(recoverable, 2) DESC, ar_id)
