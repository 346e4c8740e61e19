SELECT record_seq, claim_id, claim_status, billed_amount,
       coalesce(load_timestamp, TIMESTAMP '2025-07-01 06:00:00') AS load_timestamp
FROM bronze_claims
