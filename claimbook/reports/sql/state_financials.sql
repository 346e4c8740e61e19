-- uses: claims
SELECT state, count(*) AS claim_count,
       round(sum(billed_cents) / 100) AS total_billed, round(sum(paid_cents) / 100) AS total_paid,
       round(sum(member_liability))::DOUBLE AS total_member_liability,
       round(sum(billed_amount - paid_amount - member_liability))::DOUBLE AS total_uncollected,
       round(10000 * sum(paid_cents) / sum(billed_cents)) / 100 AS collection_rate_pct
FROM claims
GROUP BY state
