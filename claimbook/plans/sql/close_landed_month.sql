-- uses: claims_after_batch, landed_claims
WITH landed AS (
    SELECT *,
           CASE WHEN regexp_full_match(service_date, '\d{4}-\d\d-\d\d') AND service_date >= '0001'
                THEN date_trunc('month', try_cast(service_date AS DATE))::DATE END AS service_month
    FROM landed_claims
    JOIN (SELECT file_name, min(landed_at) AS landed_at FROM landing_lines WHERE feed = 'claims' GROUP BY 1)
        USING (file_name)
    WHERE claim_id IS NOT NULL AND billed_amount > 0
), latest AS (
    SELECT * FROM (FROM landed UNION ALL BY NAME FROM claims_after_batch)
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY landed_at DESC NULLS LAST, file_name DESC, line_no DESC) = 1
)
SELECT service_month, lob, count(*) AS total_claims,
       count(*) FILTER (claim_status = 'PAID') AS paid_claims,
       count(*) FILTER (claim_status = 'DENIED') AS denied_claims,
       round(sum(billed_amount))::DOUBLE AS total_billed,
       round(sum(paid_amount))::DOUBLE AS total_collected,
       round(10000 * denied_claims / total_claims) / 100 AS denial_rate_pct,
       count(file_name) AS landed_claims
FROM latest
GROUP BY service_month, lob
HAVING service_month = DATE '2025-07-01' OR count(file_name) > 0
