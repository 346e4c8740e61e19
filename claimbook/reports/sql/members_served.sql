-- The exact counts that approx_members_served estimates.
-- uses: dated_records
SELECT ['lob_month', 'lob', NULL, 'all'][grouping(lob, service_month) + 1] AS grain, lob, service_month,
       count(*) AS record_count, count(DISTINCT member_id) AS members, count(DISTINCT provider_id) AS providers
FROM dated_records
WHERE in_bronze AND claim_id IS NOT NULL AND billed_amount > 0
GROUP BY ROLLUP (lob, service_month)
