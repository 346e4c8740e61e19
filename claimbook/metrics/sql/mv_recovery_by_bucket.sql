-- uses: mv_aging_recovery
SELECT aging_bucket, lob, expected_collectible AS expected_collections, balance AS total_ar, recovery_rate_pct
FROM mv_aging_recovery
