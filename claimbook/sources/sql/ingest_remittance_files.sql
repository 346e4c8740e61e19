-- uses: remittance_segments, remittance_deposits, remittance_adjustments
WITH adjusted AS (
    SELECT file_id, claim_no, sum(adjustment_amount) AS total,
           last(carc_code ORDER BY adjustment_amount, carc_code) AS largest_code,
           last(denial_category ORDER BY adjustment_amount, carc_code) AS largest_category
    FROM remittance_adjustments GROUP BY ALL
), payers AS (
    SELECT file_id, transaction_no, first(e[2] ORDER BY place) AS payer_name
    FROM remittance_segments WHERE tag = 'N1' AND e[1] = 'PR' GROUP BY ALL
)
SELECT file_id, transaction_no, claim_no, e[1] AS claim_id, e[7] AS payer_claim_id, e[2] AS status_code,
       CASE WHEN e[2] IN ('1', '2', '3', '19', '20', '21') THEN 'PAID' WHEN e[2] = '4' THEN 'DENIED'
            WHEN e[2] = '22' THEN 'REVERSED' ELSE 'OTHER' END AS claim_status,
       amounts[3] AS billed_amount, amounts[4] AS paid_amount, amounts[5] AS member_liability,
       payer_id, payer_name, trace_number, payment_date,
       coalesce(total, 0)::DECIMAL(18, 2) AS adjusted_amount,
       billed_amount - paid_amount = adjusted_amount AS is_balanced,
       CASE WHEN e[2] = '4' THEN largest_code END AS denial_code,
       CASE WHEN e[2] = '4' THEN largest_category END AS denial_category
FROM remittance_segments
JOIN remittance_deposits USING (file_id, transaction_no)
LEFT JOIN payers USING (file_id, transaction_no)
LEFT JOIN adjusted USING (file_id, claim_no)
WHERE is_loaded_claim
