WITH entries AS (
    SELECT fiscal_year, department, cost_center_id, budget_amount FROM budget_lines
    UNION ALL BY NAME
    SELECT DISTINCT ON (posting_id) fiscal_year, department, cost_center_id, amount FROM expense_postings
), centers AS (
    SELECT department, cost_center_id, coalesce(sum(budget_amount), 0) AS planned, coalesce(sum(amount), 0) AS spent
    FROM entries
    WHERE fiscal_year = 2024
    GROUP BY ALL
)
SELECT department, cost_center_id, planned::DOUBLE AS budget, spent::DOUBLE AS actuals,
       (spent - planned)::DOUBLE AS overspend,
       (row_number() OVER (PARTITION BY department ORDER BY spent - planned DESC, cost_center_id NULLS LAST))::INTEGER
           AS rank_in_department
FROM centers
WHERE spent > planned
QUALIFY rank_in_department <= 5
