-- uses: claims, denials
WITH RECURSIVE links AS (
    SELECT claim_id AS replaced, resubmitted_claim_id AS replacing FROM denials WHERE resubmitted_claim_id IS NOT NULL
), walk(claim_id, reached, visited) AS (
    SELECT claim_id, claim_id, [claim_id] FROM denials
    UNION ALL
    SELECT claim_id, replacing, list_append(visited, replacing)
    FROM walk JOIN links ON replaced = reached
    WHERE NOT list_contains(visited, replacing)
), ends AS (
    SELECT * FROM walk ANTI JOIN links ON replaced = reached
)
SELECT d.claim_id, e.reached AS final_claim_id, (len(e.visited) - 1)::INTEGER AS resubmissions,
       CASE WHEN e.reached IS NULL THEN 'loop' WHEN c.claim_id IS NULL THEN 'missing'
            WHEN c.claim_status IN ('PAID', 'DENIED', 'PENDING') THEN lower(c.claim_status)
            ELSE 'other' END AS outcome,
       c.paid_amount AS final_paid_amount
FROM denials d LEFT JOIN ends e ON e.claim_id = d.claim_id LEFT JOIN claims c ON c.claim_id = e.reached
