SELECT * FROM bronze_claims
UNION ALL
SELECT DISTINCT *, NULL FROM claim_batch WHERE record_seq NOT IN (SELECT record_seq FROM bronze_claims)
