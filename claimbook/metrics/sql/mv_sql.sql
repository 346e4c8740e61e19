-- uses: finance_rows
SELECT lob, plan_type, sum(balance_cents) / 100 AS total_ar_balance, count(*) AS record_count,
       round(10000 * count(*) FILTER (denial_related) / nullif(count(claim_id), 0)) / 100 AS denial_rate,
       round(10000 * sum(paid_cents) / sum(billed_cents)) / 100 AS collection_rate,
       sum(days_outstanding) / count(days_outstanding) AS avg_days_in_ar,
       round(sum(score_units) / count(score_units)) / 10000 AS avg_recovery_score,
       sum(billed_cents) / 100 AS total_billed, sum(paid_cents) / 100 AS total_paid,
       round(10000 * count(appeal_date) / nullif(count(*) FILTER (denial_related), 0)) / 100 AS appeal_rate,
       round(10000 * count(*) FILTER (appeal_outcome = 'approved') / nullif(count(appeal_date), 0)) / 100
           AS appeal_approval_rate,
       round(sum(recoverable), 2)::DOUBLE AS net_recoverable_amount
FROM finance_rows
LEFT JOIN (SELECT ar_id, plan_type FROM ar_balances JOIN bronze_members USING (member_id)) USING (ar_id)
GROUP BY lob, plan_type
