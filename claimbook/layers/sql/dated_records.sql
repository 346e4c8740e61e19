-- Every claim record in bronze or in the waiting batch, with its dates read and its money in whole cents.
-- Rates elsewhere divide whole numbers scaled to the last place shown, so that halves round exactly.
WITH arrived AS (
    SELECT *, true AS in_bronze FROM bronze_claims
    UNION ALL
    SELECT DISTINCT *, NULL, false FROM claim_batch ANTI JOIN bronze_claims USING (record_seq)
), dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(service_date, '\d{4}-\d\d-\d\d') AND service_date >= '0001'
                THEN try_cast(service_date AS DATE) END AS service_date_dt,
           CASE WHEN regexp_full_match(submit_date, '\d{4}-\d\d-\d\d') AND submit_date >= '0001'
                THEN try_cast(submit_date AS DATE) END AS submit_date_dt
    FROM arrived
)
SELECT *,
       date_trunc('month', service_date_dt)::DATE AS service_month,
       (submit_date_dt - service_date_dt)::INTEGER AS days_to_submit,
       (billed_amount::DECIMAL(38, 2) * 100)::HUGEINT AS billed_cents,
       (paid_amount::DECIMAL(38, 2) * 100)::HUGEINT AS paid_cents
FROM dated
