-- uses: claims, denials
WITH repeats(join_name, repeated_keys) AS (
    SELECT 'claim', count(*) FROM (SELECT claim_id FROM claims GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'denial', count(*) FROM (SELECT claim_id FROM denials GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'provider', count(*) FROM (SELECT provider_id FROM bronze_providers GROUP BY ALL HAVING count(*) > 1)
)
SELECT *, repeated_keys = 0 AS passed FROM repeats
