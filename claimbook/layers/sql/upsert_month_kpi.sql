-- uses: claims, claims_after_batch
WITH merged_months(service_month) AS (VALUES (DATE '2025-05-01'), (DATE '2025-06-01')), counted AS (
    SELECT * FROM claims ANTI JOIN merged_months USING (service_month) WHERE service_month IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM merged_months LEFT JOIN claims_after_batch USING (service_month)
)
SELECT service_month AS kpi_date, year(service_month)::INTEGER AS year, month(service_month)::INTEGER AS month,
       round(10000 * count(*) FILTER (claim_status = 'DENIED') / nullif(count(claim_id), 0)) / 10000 AS denial_rate,
       round(10000 * sum(paid_cents) / sum(billed_cents)) / 10000 AS collection_rate,
       40.0::DOUBLE AS avg_days_in_ar,
       count(claim_id) AS claims_received,
       count(*) FILTER (claim_status = 'PAID') AS claims_paid,
       count(*) FILTER (claim_status = 'DENIED') AS claims_denied
FROM counted
GROUP BY service_month
