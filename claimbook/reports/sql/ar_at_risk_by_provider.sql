SELECT provider_id, provider_name, specialty, count(*) AS at_risk_count, sum(balance_amount)::DOUBLE AS at_risk_balance
FROM ar_balances JOIN bronze_providers USING (provider_id)
WHERE days_outstanding > 120 AND recovery_score < 0.2
GROUP BY ALL
ORDER BY at_risk_balance DESC NULLS LAST, provider_id
LIMIT 10
