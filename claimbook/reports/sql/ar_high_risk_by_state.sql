SELECT state, count(*) AS high_risk_count
FROM ar_balances
WHERE balance_amount > 10000 AND days_outstanding > 120 AND recovery_score < 0.2
GROUP BY state
