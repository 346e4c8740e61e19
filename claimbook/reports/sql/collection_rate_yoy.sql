-- uses: ma_collection_rates
SELECT m.service_month, m.total_claims, m.rate / 10000 AS collection_rate_pct, e.rate / 10000 AS prior_year_rate,
       (m.rate - e.rate) / 10000 AS yoy_change_ppts
FROM ma_collection_rates m LEFT JOIN ma_collection_rates e ON e.service_month + INTERVAL 1 YEAR = m.service_month
WHERE year(m.service_month) = 2024
