-- uses: build_silver_claims, build_denials, build_ar_aging, build_budget_actuals, build_kpi_daily
WITH totals(table_name, row_count, total) AS (
    SELECT 'bronze_members', count(*), NULL FROM bronze_members
    UNION ALL SELECT 'bronze_providers', count(*), NULL FROM bronze_providers
    UNION ALL SELECT 'bronze_claims', count(*), sum(billed_amount) FROM bronze_claims
    UNION ALL SELECT 'silver_claims', count(*), sum(billed_amount) FROM build_silver_claims
    UNION ALL SELECT 'silver_denials', count(*), sum(denial_amount) FROM build_denials
    UNION ALL SELECT 'gold_ar_aging', count(*), sum(balance_amount) FROM build_ar_aging
    UNION ALL SELECT 'gold_budget_actuals', count(*), sum(actual_amount) FROM build_budget_actuals
    UNION ALL SELECT 'gold_kpi_daily', count(*), sum(claims_received)::BIGINT FROM build_kpi_daily
)
SELECT table_name, split_part(table_name, '_', 1) AS layer, row_count, total::DECIMAL(18, 2) AS control_total
FROM totals
