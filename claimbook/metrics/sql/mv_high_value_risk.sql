SELECT coalesce(balance_amount > 10000 AND days_outstanding > 120, false) AS is_high_value_risk,
       count(*) AS record_count, sum(balance_amount)::DOUBLE AS total_ar_balance
FROM ar_balances
GROUP BY ALL
