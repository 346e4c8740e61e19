-- uses: finance_rows
SELECT denial_category, carc_code, count(*) AS ar_records,
       round(10000 * count(*) FILTER (denial_related) / nullif(count(claim_id), 0)) / 100 AS denial_rate_pct,
       round(10000 * count(appeal_date) / nullif(count(*) FILTER (denial_related), 0)) / 100 AS pct_appealed,
       round(10000 * count(*) FILTER (appeal_outcome = 'approved') / nullif(count(appeal_date), 0)) / 100
           AS pct_appeals_won,
       sum(balance_cents) / 100 AS balance_at_risk
FROM finance_rows
WHERE denial_category IS NOT NULL
GROUP BY denial_category, carc_code
