WITH planned AS (
    SELECT fiscal_year, fiscal_month, department, sum(budget_amount) AS budget FROM budget_lines GROUP BY ALL
), spent AS (
    SELECT fiscal_year, fiscal_month, department, sum(amount) AS actual
    FROM (SELECT DISTINCT ON (posting_id) * FROM expense_postings)
    GROUP BY ALL
)
SELECT printf('%d-%02d', fiscal_year, fiscal_month) AS period, fiscal_year AS year, fiscal_month AS month, department,
       coalesce(budget, 0)::DECIMAL(18, 2) AS budget_amount,
       coalesce(actual, 0)::DECIMAL(18, 2) AS actual_amount,
       (actual_amount - budget_amount)::DECIMAL(18, 2) AS variance_amount,
       round(1000000 * variance_amount::DECIMAL(38, 2) / nullif(100 * budget, 0)) / 100 + 0.0 AS variance_pct
FROM planned FULL JOIN spent USING (fiscal_year, fiscal_month, department)
