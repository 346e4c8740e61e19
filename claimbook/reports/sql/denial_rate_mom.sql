-- uses: monthly_denial_rates
SELECT service_month, lob, total_claims, rate / 10000 AS denial_rate, earlier / 10000 AS prev_month_rate,
       (rate - earlier) / 10000 AS mom_change,
       CASE sign(rate - earlier) WHEN 1 THEN 'worse' WHEN -1 THEN 'better' ELSE 'flat' END AS trend
FROM monthly_denial_rates
