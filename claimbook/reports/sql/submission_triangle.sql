-- uses: claims
WITH cells AS (
    SELECT service_month, greatest(date_diff('month', service_month, submit_date_dt), 0)::INTEGER AS months_later,
           count(*) AS claim_count, sum(billed_cents) AS cents
    FROM claims
    WHERE service_date_dt IS NOT NULL AND submit_date_dt IS NOT NULL
    GROUP BY ALL
)
SELECT service_month, months_later, claim_count, cents / 100 AS billed,
       round(10000 * sum(cents) OVER (PARTITION BY service_month ORDER BY months_later)
             / sum(cents) OVER (PARTITION BY service_month)) / 100 AS cumulative_billed_pct
FROM cells
