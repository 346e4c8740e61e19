-- uses: claims, denials
SELECT p.provider_id, provider_name, specialty, count(*) AS total_claims,
       count(*) FILTER (claim_status = 'DENIED') AS denied_claims,
       count(denial_id) FILTER (claim_status = 'DENIED' AND appeal_date IS NULL) AS written_off_claims,
       round(10000 * written_off_claims / total_claims) / 100 AS write_off_rate_pct
FROM claims c JOIN bronze_providers p USING (provider_id) LEFT JOIN denials USING (claim_id)
WHERE service_date_dt >= DATE '2025-01-01'
GROUP BY p.provider_id, provider_name, specialty
HAVING total_claims >= 10
ORDER BY write_off_rate_pct DESC, p.provider_id
LIMIT 20
