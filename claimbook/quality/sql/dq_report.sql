-- uses: dated_records, claims
WITH checked AS (
    SELECT 'bronze_claims' AS table_name, * FROM dated_records WHERE in_bronze
    UNION ALL SELECT 'silver_claims', * FROM claims
), measured AS (
    SELECT table_name,
           count(DISTINCT claim_id) FILTER (copies > 1) AS repeated,
           count(record_seq) FILTER (coalesce(billed_amount, 0) <= 0) AS invalid,
           round(10000 * count(*) FILTER (service_month = DATE '2025-05-01' AND claim_status = 'DENIED')
                 / nullif(count(*) FILTER (service_month = DATE '2025-05-01'), 0)) / 100 AS rate
    FROM (VALUES ('bronze_claims'), ('silver_claims')) AS claim_tables(table_name)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, claim_id) AS copies FROM checked) USING (table_name)
    GROUP BY table_name
), findings(table_name, check_name, severity, observed, passed) AS (
    SELECT 'bronze_claims', 'required_table', 'fail', count(*), true FROM bronze_claims
    UNION ALL SELECT 'bronze_members', 'required_table', 'fail', count(*), true FROM bronze_members
    UNION ALL SELECT 'bronze_providers', 'required_table', 'fail', count(*), true FROM bronze_providers
    UNION ALL SELECT table_name, 'duplicate_keys', 'fail', repeated, repeated = 0 FROM measured
    UNION ALL SELECT table_name, 'invalid_amounts', 'fail', invalid, invalid = 0 FROM measured
    UNION ALL SELECT table_name, 'denial_rate_range', 'warn', rate, coalesce(rate BETWEEN 2 AND 20, true) FROM measured
)
SELECT * FROM findings
