-- uses: claims
SELECT claim_status, count(*) AS claim_count, sum(billed_cents) / 100 AS total_billed,
       sum(paid_cents) / 100 AS total_paid, round(sum(billed_cents) / count(*)) / 100 AS avg_billed_per_claim
FROM claims
GROUP BY claim_status
