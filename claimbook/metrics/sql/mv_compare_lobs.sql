-- uses: claims
WITH rates AS (
    SELECT service_month,
           round(10000 * sum(paid_cents) FILTER (lob = 'MA') / sum(billed_cents) FILTER (lob = 'MA')) AS ma,
           round(10000 * sum(paid_cents) FILTER (lob = 'MCD') / sum(billed_cents) FILTER (lob = 'MCD')) AS mcd
    FROM claims
    WHERE lob IN ('MA', 'MCD') AND service_month BETWEEN DATE '2024-07-01' AND DATE '2025-06-01'
    GROUP BY service_month
)
SELECT service_month, ma / 100 AS ma_collection_rate, mcd / 100 AS mcd_collection_rate, (ma - mcd) / 100 AS gap_ppts
FROM rates
