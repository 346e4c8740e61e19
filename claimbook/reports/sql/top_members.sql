-- uses: claims
SELECT member_id, m.state, m.plan_type, m.lob, count(*) AS total_claims,
       sum(billed_cents) / 100 AS total_billed, sum(paid_cents) / 100 AS total_paid,
       (sum(billed_cents) - sum(paid_cents)) / 100 AS total_outstanding
FROM claims JOIN bronze_members m USING (member_id)
GROUP BY ALL
ORDER BY total_billed DESC, member_id
LIMIT 10
