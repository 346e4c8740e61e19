-- uses: claims
SELECT lob, count(*) AS total_claims,
       round(sum(billed_cents) / 100) AS total_billed, round(sum(paid_cents) / 100) AS total_paid,
       count(*) FILTER (claim_status = 'DENIED') AS denied_claims,
       round(10000 * denied_claims / total_claims) / 100 AS denial_rate_pct,
       round(10000 * sum(paid_cents) / sum(billed_cents)) / 100 AS collection_rate_pct
FROM claims
GROUP BY lob
