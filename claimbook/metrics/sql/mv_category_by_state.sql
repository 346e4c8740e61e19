-- uses: claims, denials
SELECT c.state, count(*) AS total_claims,
       count(*) FILTER (c.claim_status = 'DENIED' AND d.denial_category = 'prior_auth') AS category_denials,
       round(10000 * category_denials / total_claims) / 100 AS denial_rate_pct
FROM claims c LEFT JOIN denials d USING (claim_id)
WHERE year(c.service_month) = 2024
GROUP BY c.state
