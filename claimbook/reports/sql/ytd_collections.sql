-- uses: claims
WITH months AS (
    SELECT service_month, lob,
           round(sum(paid_cents) / 100) AS monthly_collected, round(sum(billed_cents) / 100) AS monthly_billed
    FROM claims
    WHERE claim_status = 'PAID' AND service_month >= DATE '2024-01-01'
    GROUP BY ALL
)
SELECT m.*, sum(e.monthly_collected) AS ytd_collected, sum(e.monthly_billed) AS ytd_billed
FROM months m
JOIN months e ON e.lob IS NOT DISTINCT FROM m.lob
             AND e.service_month BETWEEN date_trunc('year', m.service_month) AND m.service_month
GROUP BY ALL
