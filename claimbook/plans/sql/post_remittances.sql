-- uses: original_payments, claims
SELECT claim_id, count(p.claim_id) AS payment_count, count(*) FILTER (status_code = '22') AS reversal_count,
       coalesce(sum(p.paid_amount), 0)::DECIMAL(18, 2) AS remitted_amount, max(payment_date) AS last_payment_date,
       coalesce(max(c.paid_amount), 0)::DECIMAL(18, 2) AS booked_amount,
       (remitted_amount - booked_amount)::DECIMAL(18, 2) AS difference,
       CASE WHEN count(c.claim_id) = 0 THEN 'unknown_claim' WHEN payment_count = 0 THEN 'not_remitted'
            WHEN difference = 0 THEN 'matched' WHEN difference < 0 THEN 'short' ELSE 'over' END AS outcome
FROM original_payments p FULL JOIN claims c USING (claim_id)
WHERE p.claim_id IS NOT NULL OR (claim_status = 'PAID' AND submit_date_dt >= DATE '2025-01-01')
GROUP BY claim_id
