-- uses: balances, claims, build_denials
SELECT ar_id, aging_bucket, balance_amount, recovery_score, claim_status, c.lob, billed_amount, paid_amount,
       d.denial_category, carc_code, is_appealed
FROM balances JOIN claims c USING (claim_id) LEFT JOIN build_denials d USING (claim_id)
