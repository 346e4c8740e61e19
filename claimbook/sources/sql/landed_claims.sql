-- The good records of the claims feed, typed, with their file and line.
-- uses: landed_records
WITH records AS (
    SELECT file_name, line_no,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM landed_records
    WHERE feed = 'claims' AND is_good
)
SELECT f[1] AS claim_id, f[2] AS member_id, f[3] AS provider_id, f[4] AS claim_type,
       f[5] AS service_date, f[6] AS submit_date,
       f[7]::DECIMAL(18, 2) AS billed_amount, f[8]::DECIMAL(18, 2) AS allowed_amount,
       f[9]::DECIMAL(18, 2) AS paid_amount, f[10]::DECIMAL(18, 2) AS member_liability,
       f[11] AS claim_status, f[12] AS denial_category, f[13] AS lob, f[14] AS state, file_name, line_no
FROM records
