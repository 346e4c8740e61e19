-- uses: denial_trend
SELECT service_month, lob, total_claims, denial_rate_pct, rolling_3m_avg, deviation_from_rolling_avg
FROM denial_trend
WHERE deviation_from_rolling_avg > 1
