-- The loaded claim payments of the deposits that were not sent before.
-- uses: remittance_segments, remittance_deposits
SELECT e[1] AS claim_id, e[2] AS status_code, amounts[4] AS paid_amount, payment_date
FROM remittance_segments JOIN remittance_deposits USING (file_id, transaction_no)
WHERE is_loaded_claim AND NOT is_resent
