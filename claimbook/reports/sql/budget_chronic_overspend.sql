-- uses: build_budget_actuals
SELECT department, count(*) AS months_tracked, count(*) FILTER (variance_pct > 5) AS months_over_budget,
       round(sum(round(100 * variance_pct)) / count(variance_pct))::BIGINT / 100 AS avg_variance_pct,
       max(variance_pct) AS worst_month_variance_pct
FROM build_budget_actuals
WHERE year = 2024
GROUP BY department
HAVING months_over_budget >= 3
