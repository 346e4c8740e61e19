-- The rows of denial_risk_model, without their scores.
-- uses: claims
SELECT claim_id, CASE claim_status WHEN 'DENIED' THEN true WHEN 'PAID' THEN false END AS was_denied
FROM claims
WHERE service_date_dt >= DATE '2025-01-01'
