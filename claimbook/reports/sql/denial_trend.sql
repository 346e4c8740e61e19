-- uses: monthly_denial_rates
SELECT service_month, lob, total_claims, rate / 10000 AS denial_rate_pct, earlier / 10000 AS prev_month_rate,
       (rate - earlier) / 10000 AS mom_change_ppts,
       CASE sign(rate - earlier) WHEN 1 THEN 'worse' WHEN -1 THEN 'better' WHEN 0 THEN 'flat' ELSE 'first' END
           AS mom_direction,
       rolling / 10000 AS rolling_3m_avg, (rate - rolling) / 10000 AS deviation_from_rolling_avg,
       CASE WHEN abs(rate - rolling) <= 10000 THEN 'within_trend' WHEN rate > rolling THEN 'spike'
            ELSE 'improvement' END AS trend_alert
FROM monthly_denial_rates
WHERE year(service_month) = 2024
