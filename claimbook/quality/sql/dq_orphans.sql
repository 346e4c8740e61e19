-- uses: claims, denials
WITH links(relation, child_key, parent_key, is_child) AS (
    SELECT 'ar_to_claim', a.claim_id, c.claim_id, true FROM ar_balances a LEFT JOIN claims c USING (claim_id)
    UNION ALL
    SELECT 'denial_to_claim', d.claim_id, c.claim_id, true FROM denials d LEFT JOIN claims c USING (claim_id)
    UNION ALL
    SELECT 'claim_to_member', c.member_id, m.member_id, true FROM claims c LEFT JOIN bronze_members m USING (member_id)
    UNION ALL
    SELECT 'claim_to_provider', c.provider_id, p.provider_id, true
    FROM claims c LEFT JOIN bronze_providers p USING (provider_id)
)
SELECT relation, count(is_child) AS child_rows, child_rows - count(child_key) AS null_key_rows,
       count(child_key) - count(parent_key) AS orphan_rows,
       count(DISTINCT child_key) - count(DISTINCT parent_key) AS orphan_keys,
       child_rows = count(parent_key) AS passed
FROM (VALUES ('ar_to_claim'), ('denial_to_claim'), ('claim_to_member'), ('claim_to_provider')) AS listed(relation)
LEFT JOIN links USING (relation)
GROUP BY relation
