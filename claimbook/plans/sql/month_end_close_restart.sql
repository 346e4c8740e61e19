-- uses: claims, claims_after_batch, append_month_claims
SELECT 'before' AS stage, (SELECT count(*) FROM bronze_claims) AS bronze_rows, count(*) AS silver_rows,
       sum(billed_amount)::DECIMAL(18, 2) AS silver_billed, 0::BIGINT AS month_kpi_rows, NULL::BIGINT AS month_claims
FROM claims
UNION ALL
SELECT unnest(['restarted', 'rerun']), (SELECT count(*) FROM append_month_claims), count(*),
       sum(billed_amount)::DECIMAL(18, 2), 1, count(*) FILTER (service_month = DATE '2025-06-01')
FROM claims_after_batch
