-- uses: ingest_claims_csv
WITH runs AS (
    SELECT file_name, CASE WHEN min(landed_at) < TIMESTAMP '2025-07-16' THEN 1 ELSE 2 END AS load_run
    FROM landing_lines WHERE feed = 'claims' GROUP BY file_name
)
SELECT file_name, load_run, count(*) AS row_count, sum(billed_amount)::DECIMAL(18, 2) AS total_billed
FROM ingest_claims_csv JOIN runs USING (file_name)
GROUP BY file_name, load_run
