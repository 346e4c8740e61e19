SELECT claim_id, first_name || ' ' || last_name AS member_name, c.lob, c.state, claim_type,
       billed_amount, paid_amount, claim_status, denial_category
FROM bronze_claims c JOIN bronze_members USING (member_id)
