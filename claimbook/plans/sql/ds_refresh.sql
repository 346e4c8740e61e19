-- uses: ds_claims_trend, ds_ar_aging, ds_budget_variance, ds_denial_breakdown, ds_kpi_trend
WITH totals(dataset, row_count, total) AS (
    SELECT 'ds_claims_trend', count(*), sum(total_claims) FROM ds_claims_trend
    UNION ALL SELECT 'ds_ar_aging', count(*), sum(record_count) FROM ds_ar_aging
    UNION ALL SELECT 'ds_budget_variance', count(*), sum(actuals::BIGINT) FROM ds_budget_variance
    UNION ALL SELECT 'ds_denial_breakdown', count(*), sum(denial_count) FROM ds_denial_breakdown
    UNION ALL SELECT 'ds_kpi_trend', count(*), sum(claims_received) FROM ds_kpi_trend
)
SELECT dataset, row_count, coalesce(total, 0)::BIGINT AS control_total FROM totals
