-- uses: finance_rows
SELECT ar_id, lob, state, aging_bucket, denial_category, carc_code, claim_type, provider_tier, specialty,
       service_month, service_year, is_network, denial_related, balance_amount, recovery_score
FROM finance_rows
