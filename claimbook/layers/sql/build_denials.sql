-- uses: denials
SELECT denial_id, claim_id, member_id, provider_id,
       CASE WHEN regexp_full_match(d.denial_date, '\d{4}-\d\d-\d\d') AND d.denial_date >= '0001'
            THEN try_cast(d.denial_date AS DATE) END AS denial_date,
       denial_category, carc_code, denial_description, recommended_action, denial_amount,
       d.appeal_date IS NOT NULL AS is_appealed,
       CASE WHEN regexp_full_match(d.appeal_date, '\d{4}-\d\d-\d\d') AND d.appeal_date >= '0001'
            THEN try_cast(d.appeal_date AS DATE) END AS appeal_date,
       appeal_outcome, lob, state
FROM denials d LEFT JOIN denial_codes USING (denial_category)
