-- uses: build_budget_actuals
SELECT department, year, period, month, round(budget_amount)::DOUBLE AS budget,
       round(actual_amount)::DOUBLE AS actuals, round(variance_amount)::DOUBLE AS variance, variance_pct,
       if(abs(variance_pct) > 5, if(variance_pct > 0, 'Over Budget', 'Under Budget'), 'On Track') AS budget_status
FROM build_budget_actuals
