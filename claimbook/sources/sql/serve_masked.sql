-- uses: claims
SELECT caller, CASE WHEN caller = 'auditor' THEN nullif(date_of_birth[:4], '') ELSE '****' END AS birth_year,
       count(DISTINCT member_id) AS member_count, count(*) AS claim_count,
       sum(paid_amount)::DECIMAL(18, 2) AS total_paid
FROM (SELECT member_id, paid_amount, unnest(['auditor', 'analyst', 'guest']) AS caller FROM claims)
JOIN bronze_members USING (member_id)
GROUP BY ALL
