-- uses: landed_records
SELECT feed, file_name, count(*) FILTER (is_record) AS record_count, count(*) FILTER (is_good) AS loaded_count,
       record_count - loaded_count AS rejected_count
FROM landed_records
GROUP BY feed, file_name
