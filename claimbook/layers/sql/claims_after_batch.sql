-- Each claim's latest valid record once the waiting batch has been appended.
-- uses: dated_records
SELECT * FROM dated_records
WHERE claim_id IS NOT NULL AND billed_amount > 0
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY record_seq DESC) = 1
