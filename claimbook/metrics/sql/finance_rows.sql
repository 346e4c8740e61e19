-- Every open balance with its claim, denial and provider.
-- uses: balances, claims, denials
SELECT b.ar_id, c.lob, b.state, b.aging_bucket, d.denial_category, k.carc_code, c.claim_type, p.provider_tier,
       p.specialty, c.service_month, year(c.service_month)::INTEGER AS service_year, p.is_network,
       coalesce(c.claim_status = 'DENIED', false) AS denial_related, b.balance_amount, b.recovery_score,
       b.balance_cents, b.score_units, b.recoverable, b.days_outstanding,
       c.claim_id, c.billed_cents, c.paid_cents, d.appeal_date, d.appeal_outcome
FROM balances b
LEFT JOIN claims c ON c.claim_id = b.claim_id
LEFT JOIN denials d ON d.claim_id = b.claim_id
LEFT JOIN denial_codes k ON k.denial_category = d.denial_category
LEFT JOIN bronze_providers p ON p.provider_id = c.provider_id
