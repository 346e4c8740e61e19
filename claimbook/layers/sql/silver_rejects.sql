-- uses: claims
SELECT b.record_seq, b.claim_id, b.billed_amount,
       CASE WHEN b.claim_id IS NULL THEN 'missing_claim_id'
            WHEN coalesce(b.billed_amount, 0) <= 0 THEN 'invalid_amount'
            WHEN c.record_seq > b.record_seq THEN 'superseded'
            ELSE 'repeated' END AS reason,
       count(*) - count(DISTINCT c.claim_id) FILTER (c.record_seq = b.record_seq) AS dropped_rows,
       c.record_seq AS kept_record_seq
FROM bronze_claims b LEFT JOIN claims c ON c.claim_id = b.claim_id
GROUP BY b.record_seq, b.claim_id, b.billed_amount, c.record_seq
HAVING dropped_rows > 0
