-- uses: rolling_collection_rates
SELECT month, sum(rolling) / (10000 * 420 * count(rolling)) AS avg_rolling_collection_rate,
       min(rate) / 10000 AS min_daily_rate, max(rate) / 10000 AS max_daily_rate
FROM rolling_collection_rates
GROUP BY month
HAVING sum(rolling) < 8800 * 420 * count(rolling)
