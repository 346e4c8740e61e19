-- The MA line's monthly collection rate in ten-thousandths of a percent.
-- uses: claims
SELECT service_month, count(*) AS total_claims, round(1000000 * sum(paid_cents) / sum(billed_cents)) AS rate
FROM claims
WHERE lob = 'MA'
GROUP BY service_month
