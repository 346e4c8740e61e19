-- uses: claims
WITH doubtful AS (
    SELECT c.state, balance_amount, balance_amount > 10000 AND days_outstanding > 120 AND recovery_score < 0.2 AS worst
    FROM ar_balances b JOIN claims c USING (claim_id) SEMI JOIN bronze_providers p ON p.provider_id = b.provider_id
    WHERE days_outstanding > 90 AND recovery_score < 0.5
)
SELECT state, count(*) AS total_at_risk, count(*) FILTER (worst) AS critical_count,
       coalesce(sum(balance_amount) FILTER (worst), 0)::DOUBLE AS critical_balance
FROM doubtful
GROUP BY state
