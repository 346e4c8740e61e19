-- The segments of every transaction that runs from its ST to an SE, with the claim that each stands in.
WITH pieces AS (
    SELECT file_id, landed_at, content[4] AS separator, content[105] AS component_separator,
           [piece FOR piece IN [replace(replace(raw, chr(13), ''), chr(10), '')
                                FOR raw IN string_split(content, content[106])] IF piece <> ''] AS texts
    FROM remittance_files
    WHERE content LIKE 'ISA%' AND length(content) >= 106
), numbered AS (
    SELECT *,
           (count(*) FILTER (tag = 'ST') OVER so_far)::INTEGER AS transaction_no,
           (count(*) FILTER (tag = 'CLP') OVER so_far)::INTEGER AS claim_no,
           max(place) FILTER (tag IN ('ST', 'LX', 'CLP', 'PLB', 'SE')) OVER so_far AS loop_start
    FROM (SELECT *, string_split(segment, separator)[1] AS tag,
                 [nullif(element, '') FOR element IN string_split(segment, separator)[2:]] AS e
          FROM (SELECT * EXCLUDE (texts), unnest(texts) AS segment, generate_subscripts(texts, 1) AS place FROM pieces))
    WINDOW so_far AS (PARTITION BY file_id ORDER BY place)
)
SELECT *,
       [CASE WHEN regexp_full_match(element, '-?(\d{1,16}(\.\d\d?)?|\.\d\d?)') THEN element::DECIMAL(18, 2) END
        FOR element IN e] AS amounts,
       tag = 'CLP' AND e[1] IS NOT NULL AND amounts[3] IS NOT NULL AND amounts[4] IS NOT NULL
           AND (e[5] IS NULL OR amounts[5] IS NOT NULL) AS is_loaded_claim
FROM numbered
WHERE transaction_no > 0
QUALIFY place <= min(place) FILTER (tag = 'SE') OVER (PARTITION BY file_id, transaction_no)
