-- uses: lob_summary, metric_query
WITH receivables AS (
    SELECT dimension_value AS lob, * FROM metric_query WHERE dimension = 'lob'
), statuses(lob, measure, value, target, is_met) AS (
    SELECT lob, 'denial_rate', denial_rate_pct, 'below 6', denial_rate_pct < 6 FROM lob_summary
    UNION ALL SELECT lob, 'collection_rate', collection_rate_pct, 'above 90', collection_rate_pct > 90 FROM lob_summary
    UNION ALL SELECT lob, 'avg_days_in_ar', avg_days_in_ar, 'below 40', avg_days_in_ar < 40 FROM receivables
    UNION ALL
    SELECT lob, 'appeal_approval_rate', appeal_approval_rate, 'above 35', appeal_approval_rate > 35 FROM receivables
)
SELECT * FROM statuses
