-- uses: build_budget_actuals
SELECT department, round(sum(budget_amount))::DOUBLE AS ytd_budget, round(sum(actual_amount))::DOUBLE AS ytd_actuals,
       round(sum(variance_amount))::DOUBLE AS ytd_variance,
       round(1000000 * sum(variance_amount) / nullif(100 * sum(budget_amount), 0))::BIGINT / 100 AS ytd_variance_pct
FROM build_budget_actuals
WHERE year = 2024
GROUP BY department
