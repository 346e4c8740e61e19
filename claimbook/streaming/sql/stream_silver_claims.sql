-- uses: build_silver_claims
SELECT claim_id, record_seq, provider_id, claim_status, billed_amount, paid_amount,
       provider_tier, specialty, is_network, service_month, days_to_submit
FROM build_silver_claims
