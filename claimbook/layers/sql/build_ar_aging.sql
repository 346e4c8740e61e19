-- uses: balances, claims
SELECT ar_id, claim_id, member_id, provider_id, service_date, balance_amount, lob, state, aging_bucket,
       days_outstanding, recovery_score,
       EXISTS (FROM claims c WHERE c.claim_id = b.claim_id AND c.claim_status = 'DENIED') AS denial_related,
       last_worked_date
FROM balances b
