-- uses: denials
SELECT state, denial_category, count(*) AS denial_count, round(sum(denial_amount))::DOUBLE AS total_denied_amount,
       round(100 * sum(denial_amount) / count(denial_amount)) / 100 AS avg_denial_amount
FROM denials
GROUP BY state, denial_category
