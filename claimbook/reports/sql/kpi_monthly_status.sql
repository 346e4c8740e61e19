-- uses: rolling_collection_rates
SELECT month, round(sum(rolling) / (420 * count(rolling))) / 100 AS avg_rolling_cr_pct,
       round(min(rolling) / 420) / 100 AS worst_day_pct,
       count(*) FILTER (rolling < 8800 * 420) AS days_below_threshold,
       CASE WHEN avg_rolling_cr_pct < 88 THEN 'below'
            WHEN days_below_threshold > 0 THEN 'dipped' ELSE 'ok' END AS status
FROM rolling_collection_rates
GROUP BY month
