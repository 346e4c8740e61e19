-- uses: claims
WITH rates AS (
    SELECT provider_id, specialty, year(service_month) AS year, count(*) AS volume,
           round(10000 * count(*) FILTER (claim_status = 'DENIED') / count(*)) AS denied,
           round(10000 * sum(paid_cents) / sum(billed_cents)) AS collected
    FROM claims JOIN bronze_providers USING (provider_id)
    GROUP BY ALL
    HAVING count(*) >= 20
), scores AS (
    SELECT provider_id, year, denied,
           round(100 * (rank() OVER (peers ORDER BY denied) + rank() OVER (peers ORDER BY collected DESC NULLS LAST)
                        + rank() OVER (peers ORDER BY volume DESC)) / 3) / 100 AS score
    FROM rates
    WINDOW peers AS (PARTITION BY specialty, year)
)
SELECT provider_id, provider_name, specialty, a.score AS score_2024, b.score AS score_2025,
       a.denied / 100 AS denial_rate_2024, b.denied / 100 AS denial_rate_2025,
       CASE sign(b.score - a.score) WHEN -1 THEN 'improved' WHEN 1 THEN 'worsened' WHEN 0 THEN 'flat'
            ELSE if(a.score IS NULL, 'new', 'no_data') END AS yoy_trend
FROM (FROM scores WHERE year = 2024) a
FULL JOIN (FROM scores WHERE year = 2025) b USING (provider_id)
JOIN bronze_providers USING (provider_id)
