-- uses: ma_collection_rates
WITH paired AS (
    SELECT *, lag(rate) OVER (ORDER BY service_month) AS earlier
    FROM ma_collection_rates
    WHERE year(service_month) = 2024
)
SELECT service_month, total_claims, rate / 10000 AS collection_rate_pct, earlier / 10000 AS prev_month_rate,
       (rate - earlier) / 10000 AS mom_change_ppts,
       CASE WHEN earlier IS NULL THEN 'first' WHEN rate > earlier THEN 'improved'
            WHEN rate < earlier THEN 'worsened' ELSE 'flat' END AS direction
FROM paired
