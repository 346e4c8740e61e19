-- The rows of recovery_score_model, without their scores.
SELECT 'holdout' AS population, ar_id, was_collected FROM ar_closed WHERE closed_date >= DATE '2025-01-01'
UNION ALL
SELECT 'open', ar_id, NULL FROM ar_balances
