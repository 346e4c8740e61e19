-- Each day's rolling collection rate in ten-thousandths, times 420 so that every mean of up to 7 is whole.
-- uses: claims
WITH days AS (
    SELECT service_date_dt, service_month AS month, round(10000 * sum(paid_cents) / sum(billed_cents)) AS rate
    FROM claims
    WHERE service_date_dt IS NOT NULL
    GROUP BY ALL
)
SELECT month, rate, 420 * sum(rate) OVER week / count(rate) OVER week AS rolling
FROM days
WINDOW week AS (ORDER BY service_date_dt ROWS 6 PRECEDING)
