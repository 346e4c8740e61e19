-- The sorted amounts and delays of which approx_claim_percentiles estimates the percentiles.
-- uses: claims
SELECT claim_type, list(billed_amount::DOUBLE ORDER BY billed_amount) AS billed,
       coalesce(list(days_to_submit ORDER BY days_to_submit) FILTER (days_to_submit IS NOT NULL), []) AS lag
FROM claims
GROUP BY claim_type
