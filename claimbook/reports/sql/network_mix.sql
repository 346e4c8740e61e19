SELECT specialty, count(DISTINCT provider_id) AS provider_count,
       count(*) FILTER (is_network) AS in_network_count, count(*) FILTER (NOT is_network) AS out_of_network_count,
       round(1000 * in_network_count / provider_count) / 10 AS in_network_pct
FROM bronze_providers
GROUP BY specialty
