-- uses: ds_kpi_trend
SELECT kpi_date, denial_rate AS daily_denial_rate, collection_rate AS daily_collection_rate,
       rolling_7d_denial_rate, rolling_7d_collection_rate, avg_days_in_ar
FROM ds_kpi_trend
