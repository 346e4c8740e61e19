-- uses: metric_query
SELECT dimension_value AS lob, denial_rate AS denial_rate_pct, collection_rate AS collection_rate_pct,
       total_ar_balance AS ar_balance, record_count AS open_ar_records
FROM metric_query
WHERE dimension = 'lob'
