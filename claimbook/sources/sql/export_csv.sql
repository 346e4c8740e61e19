SELECT nullif(denial_id, '') AS denial_id, nullif(claim_id, '') AS claim_id, nullif(denial_date, '') AS denial_date,
       nullif(denial_category, '') AS denial_category, denial_amount,
       nullif(appeal_outcome, '') AS appeal_outcome, nullif(payer_note, '') AS payer_note
FROM (SELECT DISTINCT ON (denial_id) * FROM claim_denials)
