-- Every landed line, with whether it is a record and whether it matches its feed's layout from end to end.
WITH patterns AS (
    SELECT '("([^"]|"")*"|[^",]*)' AS any_text,
           '(-?\d{1,16}(\.\d\d?)?|"(-?\d{1,16}(\.\d\d?)?)?")?' AS money,
           '(-?\d(\.\d{1,4})?|"(-?\d(\.\d{1,4})?)?")?' AS fraction,
           '(?i:true|false|"(true|false)?")?' AS flag
), layouts(feed, layout) AS (
    SELECT 'claims', repeat(any_text || ',', 6) || repeat(money || ',', 4) || repeat(any_text || ',', 4) FROM patterns
    UNION ALL SELECT 'members', repeat(any_text || ',', 9) || flag || ',' FROM patterns
    UNION ALL SELECT 'providers', repeat(any_text || ',', 7) || flag || ',' || fraction || ',' FROM patterns
)
SELECT landing_lines.*,
       line_text <> '' AND line_no > min(line_no) OVER (PARTITION BY feed, file_name) AS is_record,
       is_record AND coalesce(regexp_full_match(line_text || ',', layout), false) AS is_good
FROM landing_lines LEFT JOIN layouts USING (feed)
