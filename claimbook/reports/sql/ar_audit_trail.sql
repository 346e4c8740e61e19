-- uses: claims
SELECT b.ar_id, b.claim_id, b.balance_amount, r.record_seq,
       CASE WHEN r.record_seq IS NULL THEN 'no_source'
            WHEN r.record_seq IN (SELECT record_seq FROM claims) THEN 'current'
            WHEN r.billed_amount > 0 THEN 'superseded'
            ELSE 'invalid' END AS record_role,
       coalesce(r.copies, 0) AS copies, r.claim_status, r.billed_amount, r.paid_amount, r.load_timestamp
FROM ar_balances b
LEFT JOIN (SELECT *, count(*) AS copies FROM bronze_claims GROUP BY ALL) r ON r.claim_id = b.claim_id
