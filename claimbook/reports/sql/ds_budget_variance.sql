-- uses: budget_variance_status
SELECT * FROM budget_variance_status WHERE year = 2024
