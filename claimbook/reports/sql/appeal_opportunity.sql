-- uses: build_denials
WITH categories AS (
    SELECT denial_category, recommended_action, count(*) FILTER (NOT is_appealed) AS unappealed_count,
           coalesce(sum(denial_amount) FILTER (NOT is_appealed), 0) AS amount,
           count(*) FILTER (is_appealed AND appeal_outcome = 'approved') AS won,
           nullif(won + count(*) FILTER (is_appealed AND appeal_outcome = 'denied'), 0) AS decided
    FROM build_denials
    GROUP BY denial_category, recommended_action
)
SELECT denial_category, recommended_action, unappealed_count, amount::DOUBLE AS unappealed_amount,
       round(10000 * won / decided) / 100 AS decided_win_rate_pct,
       round(100 * amount * won / (100 * decided)) AS expected_recovery
FROM categories
