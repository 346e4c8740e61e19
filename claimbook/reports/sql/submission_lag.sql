-- uses: claims
SELECT claim_type, count(*) AS claim_count,
       round(10 * sum(days_to_submit) / count(days_to_submit)) / 10 AS avg_days_to_submit,
       min(days_to_submit) AS min_days, max(days_to_submit) AS max_days,
       if(avg(days_to_submit) > 30, 'risk', 'ok') AS timely_filing_status
FROM claims
WHERE claim_status = 'PAID'
GROUP BY claim_type
