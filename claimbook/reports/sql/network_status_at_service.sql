-- uses: claims
WITH dated AS (
    SELECT claim_id, provider_id,
           (SELECT max(roster_date) FROM (SELECT DISTINCT roster_date FROM provider_rosters)
            WHERE roster_date <= service_date_dt) AS roster_date
    FROM claims
)
SELECT claim_id, provider_id, roster_date, r.provider_tier AS tier_at_service, r.is_network AS network_at_service,
       p.is_network AS network_now, coalesce(r.is_network <> p.is_network, false) AS network_changed
FROM dated
LEFT JOIN provider_rosters r USING (provider_id, roster_date)
LEFT JOIN bronze_providers p USING (provider_id)
