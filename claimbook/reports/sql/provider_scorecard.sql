-- uses: provider_performance_tiers
SELECT * FROM provider_performance_tiers WHERE performance_tier = 1
