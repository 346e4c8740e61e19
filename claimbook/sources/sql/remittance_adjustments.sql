-- uses: remittance_segments
WITH in_claims AS (
    SELECT s.*, c.e[1] AS claim_id,
           (count(*) FILTER (s.tag = 'CAS') OVER so_far)::INTEGER AS cas_no,
           (count(*) FILTER (s.tag = 'SVC') OVER so_far)::INTEGER AS service_line,
           max(s.place) FILTER (s.tag = 'SVC') OVER so_far AS line_start
    FROM remittance_segments s
    JOIN remittance_segments c ON c.file_id = s.file_id AND c.place = s.loop_start AND c.is_loaded_claim
    WINDOW so_far AS (PARTITION BY s.file_id, s.claim_no ORDER BY s.place)
), slots AS (
    SELECT a.file_id, a.claim_no, cas_no, slot, claim_id, service_line,
           nullif(string_split(line.e[1], a.component_separator)[2], '') AS procedure_code,
           a.e[1] || '-' || a.e[3 * slot - 1] AS carc_code, a.amounts[3 * slot] AS adjustment_amount
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS slot FROM in_claims WHERE tag = 'CAS') a
    LEFT JOIN remittance_segments line ON line.file_id = a.file_id AND line.place = a.line_start
)
SELECT *, (SELECT min(denial_category) FROM denial_codes k WHERE k.carc_code = slots.carc_code) AS denial_category
FROM slots
WHERE carc_code IS NOT NULL AND adjustment_amount IS NOT NULL
