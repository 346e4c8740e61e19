-- uses: dedupe_claims
WITH candidates AS (
    SELECT * EXCLUDE (load_timestamp), true AS is_stored FROM dedupe_claims
    UNION ALL SELECT *, false FROM claim_batch WHERE claim_id IS NOT NULL AND billed_amount > 0
)
SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY claim_id) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM candidates
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY record_seq DESC, is_stored DESC) = 1
