-- uses: claims
WITH paid AS (
    SELECT *, allowed_amount - paid_amount - coalesce(member_liability, 0) AS shortfall
    FROM claims
    WHERE claim_status = 'PAID' AND allowed_amount IS NOT NULL AND paid_amount IS NOT NULL
)
SELECT service_month, lob, count(*) AS paid_claims, count(*) FILTER (shortfall > 0) AS underpaid_claims,
       coalesce(sum(shortfall) FILTER (shortfall > 0), 0)::DOUBLE AS underpaid_amount,
       round(10000 * round(100 * underpaid_amount) / nullif(100 * sum(allowed_amount), 0)) / 100
           AS underpaid_pct_of_allowed
FROM paid
GROUP BY service_month, lob
