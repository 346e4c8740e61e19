-- uses: denials
SELECT denial_category, carc_code, denial_description, count(*) AS denial_count,
       round(sum(denial_amount))::DOUBLE AS total_denied_amount,
       round(100 * sum(denial_amount) / count(denial_amount)) / 100 AS avg_denial_amount,
       count(appeal_date) AS appealed_count,
       round(10000 * appealed_count / denial_count) / 100 AS appeal_rate_pct,
       round(10000 * count(*) FILTER (appeal_outcome = 'approved') / nullif(appealed_count, 0)) / 100
           AS appeal_win_rate_pct
FROM denials LEFT JOIN denial_codes USING (denial_category)
GROUP BY denial_category, carc_code, denial_description
