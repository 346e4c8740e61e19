-- uses: claims
WITH ages AS (
    SELECT service_date AS day_text, round(10 * sum(days_outstanding) / count(days_outstanding)) / 10 + 0.0 AS age
    FROM ar_balances GROUP BY ALL
)
SELECT service_date_dt AS kpi_date, year(service_date_dt)::INTEGER AS year, month(service_date_dt)::INTEGER AS month,
       round(10000 * count(*) FILTER (claim_status = 'DENIED') / count(*)) / 10000 AS denial_rate,
       round(10000 * sum(paid_cents) / sum(billed_cents)) / 10000 AS collection_rate,
       any_value(age) AS avg_days_in_ar,
       count(*) AS claims_received,
       count(*) FILTER (claim_status = 'PAID') AS claims_paid,
       count(*) FILTER (claim_status = 'DENIED') AS claims_denied
FROM claims LEFT JOIN ages ON day_text = service_date
WHERE service_date_dt IS NOT NULL
GROUP BY service_date_dt
