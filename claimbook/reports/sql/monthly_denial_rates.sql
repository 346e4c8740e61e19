-- Each line's monthly denial rate from 2024 on, in ten-thousandths of a percent, with the one before it and
-- the rounded mean of up to three.
-- uses: claims
WITH months AS (
    SELECT service_month, lob, count(*) AS total_claims,
           round(1000000 * count(*) FILTER (claim_status = 'DENIED') / count(*)) AS rate
    FROM claims
    WHERE service_month >= DATE '2024-01-01'
    GROUP BY service_month, lob
)
SELECT *, lag(rate) OVER recent AS earlier, round(sum(rate) OVER recent / count(*) OVER recent) AS rolling
FROM months
WINDOW recent AS (PARTITION BY lob ORDER BY service_month ROWS 2 PRECEDING)
