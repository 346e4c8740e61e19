-- uses: original_payments, claims
WITH waits AS (
    SELECT claim_type, pay_day, pay_day - service_date_dt AS from_service, pay_day - submit_date_dt AS from_submit
    FROM claims
    LEFT JOIN (SELECT claim_id, min(payment_date) AS pay_day FROM original_payments WHERE paid_amount > 0 GROUP BY 1)
        USING (claim_id)
    WHERE claim_status = 'PAID'
)
SELECT claim_type, count(*) AS claim_count, count(pay_day) AS remitted_claims,
       round(10 * sum(from_service) / count(from_service)) / 10 AS avg_days_to_payment,
       min(from_service)::INTEGER AS min_days, max(from_service)::INTEGER AS max_days,
       round(10 * sum(from_submit) / count(from_submit)) / 10 AS avg_days_from_submit
FROM waits
GROUP BY claim_type
