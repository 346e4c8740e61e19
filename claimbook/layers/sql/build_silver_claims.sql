-- uses: dedupe_claims, claims
SELECT b.*, p.provider_tier, p.specialty, p.is_network,
       c.service_date_dt, c.submit_date_dt, c.service_month, c.days_to_submit,
       TIMESTAMP '2025-07-01 06:00:00' AS silver_load_ts
FROM dedupe_claims b
JOIN claims c ON c.claim_id = b.claim_id
LEFT JOIN bronze_providers p ON p.provider_id = b.provider_id
