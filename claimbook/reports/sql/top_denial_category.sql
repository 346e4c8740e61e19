-- uses: claims
SELECT lob, denial_category AS top_denial_category, count(*) AS denial_count
FROM claims
WHERE claim_status = 'DENIED'
GROUP BY lob, denial_category
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY lob)
