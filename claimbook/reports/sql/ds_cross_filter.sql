-- uses: ds_claims_trend, ds_ar_aging, ds_budget_variance, ds_denial_breakdown, ds_kpi_trend
WITH marked(dataset, is_kept, amount) AS (
    SELECT 'ds_claims_trend', lob IN ('MA', 'MCD') AND service_month BETWEEN '2024-07-01' AND '2024-12-01', total_claims
    FROM ds_claims_trend
    UNION ALL SELECT 'ds_ar_aging', lob IN ('MA', 'MCD'), record_count FROM ds_ar_aging
    UNION ALL SELECT 'ds_budget_variance', true, actuals::BIGINT FROM ds_budget_variance
    UNION ALL
    SELECT 'ds_denial_breakdown', lob IN ('MA', 'MCD') AND denial_category = 'prior_auth', denial_count
    FROM ds_denial_breakdown
    UNION ALL SELECT 'ds_kpi_trend', true, claims_received FROM ds_kpi_trend
), listed(dataset, filters_applied) AS (
    VALUES ('ds_claims_trend', 2), ('ds_ar_aging', 1), ('ds_budget_variance', 0), ('ds_denial_breakdown', 2),
           ('ds_kpi_trend', 0)
)
SELECT dataset, filters_applied, count(amount) AS rows_before, count(*) FILTER (is_kept) AS rows_after,
       coalesce(sum(amount) FILTER (is_kept), 0)::BIGINT AS total_after
FROM listed LEFT JOIN marked USING (dataset)
GROUP BY dataset, filters_applied
