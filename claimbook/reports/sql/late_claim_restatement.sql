-- uses: claims, claims_after_batch
SELECT service_month, lob,
       count(*) FILTER (side = -1) AS claims_before, count(*) FILTER (side = 1) AS claims_after,
       count(*) FILTER (side = -1 AND claim_status = 'DENIED') AS denied_before,
       count(*) FILTER (side = 1 AND claim_status = 'DENIED') AS denied_after,
       sum(side * billed_amount)::DECIMAL(18, 2) AS billed_change,
       coalesce(sum(side * paid_amount), 0)::DECIMAL(18, 2) AS paid_change
FROM (SELECT *, -1 AS side FROM claims UNION ALL SELECT *, 1 FROM claims_after_batch)
WHERE service_month < DATE '2025-06-01'
GROUP BY service_month, lob
HAVING claims_before <> claims_after OR denied_before <> denied_after OR billed_change <> 0 OR paid_change <> 0
