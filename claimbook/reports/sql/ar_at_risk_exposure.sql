-- uses: balances
SELECT b.state, lob, specialty, count(*) AS high_risk_count,
       count(*) FILTER (balance_amount > 10000) AS high_value_count,
       round(sum(balance_cents) / 100) AS total_at_risk_balance,
       round(sum(score_units) / count(*)) / 10000 AS avg_recovery_score,
       round(10 * sum(days_outstanding) / count(*)) / 10 AS avg_days_outstanding
FROM balances b LEFT JOIN bronze_providers USING (provider_id)
WHERE days_outstanding > 120 AND recovery_score < 0.2
GROUP BY b.state, lob, specialty
HAVING total_at_risk_balance > 50000
