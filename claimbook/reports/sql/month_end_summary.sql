-- uses: ds_claims_trend
SELECT * EXCLUDE (collection_rate_pct) FROM ds_claims_trend WHERE service_month = DATE '2025-05-01'
