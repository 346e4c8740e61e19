-- uses: finance_rows
WITH by_dimension AS (
    SELECT *,
           unnest(['all', 'lob', 'state', 'aging_bucket', 'denial_category', 'carc_code', 'claim_type',
                   'provider_tier', 'specialty', 'service_month', 'service_year', 'is_network', 'denial_related'])
               AS dimension,
           unnest([NULL, lob, state, aging_bucket, denial_category, carc_code, claim_type, provider_tier, specialty,
                   service_month::VARCHAR, service_year::VARCHAR, is_network::VARCHAR, denial_related::VARCHAR])
               AS dimension_value
    FROM finance_rows
    UNION ALL BY NAME SELECT 'all' AS dimension
)
SELECT dimension, dimension_value, sum(balance_cents) / 100 AS total_ar_balance, count(ar_id) AS record_count,
       round(10000 * count(*) FILTER (denial_related) / nullif(count(claim_id), 0)) / 100 AS denial_rate,
       round(10000 * sum(paid_cents) / sum(billed_cents)) / 100 AS collection_rate,
       sum(days_outstanding) / count(days_outstanding) AS avg_days_in_ar,
       round(sum(score_units) / count(score_units)) / 10000 AS avg_recovery_score,
       sum(billed_cents) / 100 AS total_billed, sum(paid_cents) / 100 AS total_paid,
       round(10000 * count(appeal_date) / nullif(count(*) FILTER (denial_related), 0)) / 100 AS appeal_rate,
       round(10000 * count(*) FILTER (appeal_outcome = 'approved') / nullif(count(appeal_date), 0)) / 100
           AS appeal_approval_rate,
       round(sum(recoverable), 2)::DOUBLE AS net_recoverable_amount
FROM by_dimension
GROUP BY dimension, dimension_value
