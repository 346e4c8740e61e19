-- uses: build_kpi_daily
WITH rolled AS (
    SELECT *,
           round(sum(round(10000 * denial_rate)) OVER week / count(denial_rate) OVER week) / 10000
               AS rolling_7d_denial_rate,
           round(sum(round(10000 * collection_rate)) OVER week / count(collection_rate) OVER week) / 10000
               AS rolling_7d_collection_rate,
           round(sum(round(10 * avg_days_in_ar)) OVER week / count(avg_days_in_ar) OVER week) / 10
               AS rolling_7d_days_in_ar
    FROM build_kpi_daily
    WINDOW week AS (ORDER BY kpi_date ROWS 6 PRECEDING)
)
SELECT *, CASE WHEN rolling_7d_collection_rate >= 0.9 THEN 'on_target'
               WHEN rolling_7d_collection_rate >= 0.88 THEN 'below_target'
               WHEN rolling_7d_collection_rate < 0.88 THEN 'alert' END AS collection_band
FROM rolled
