SELECT DISTINCT ON (claim_id) * FROM bronze_claims
WHERE claim_id IS NOT NULL AND billed_amount > 0
ORDER BY claim_id, record_seq DESC
