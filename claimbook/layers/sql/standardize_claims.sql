-- uses: claims
WITH cleaned AS (
    SELECT claim_id,
           [claim_status, lob, state] AS raw,
           [nullif(translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
            FOR code IN [claim_status, lob, state]] AS codes,
           [CASE WHEN written LIKE '%0000%' THEN NULL
                 WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d') THEN try_strptime(written, '%Y-%m-%d')
                 WHEN regexp_full_match(written, '\d\d/\d\d/\d{4}') THEN try_strptime(written, '%m/%d/%Y') END::DATE
            FOR written IN [trim(service_date, ' '), trim(submit_date, ' ')]] AS days
    FROM claims
)
SELECT claim_id, codes[1] AS claim_status, codes[2] AS lob, codes[3] AS state,
       days[1] AS service_date_dt, days[2] AS submit_date_dt, codes IS DISTINCT FROM raw AS codes_changed
FROM cleaned
