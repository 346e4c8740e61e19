-- uses: dedupe_claims, merge_upsert
SELECT m.claim_id, c.claim_id IS NOT NULL AS in_v0, c.claim_status AS status_v0, c.paid_amount AS paid_v0,
       c.load_timestamp AS loaded_v0,
       CASE WHEN in_v0 THEN coalesce(c.load_timestamp, TIMESTAMP '2025-07-01 06:00:00') END AS loaded_v1,
       m.claim_status AS status_v2, m.paid_amount AS paid_v2
FROM merge_upsert m LEFT JOIN dedupe_claims c USING (claim_id)
