WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY roster_date) - 1 AS version FROM provider_rosters
), runs AS (
    SELECT *, version - row_number() OVER (
                  PARTITION BY provider_id, provider_tier, is_network, contract_rate_pct ORDER BY version) AS run
    FROM numbered
)
SELECT provider_id, provider_tier, is_network, contract_rate_pct, min(version)::INTEGER AS valid_from,
       (nullif(max(version), (SELECT max(version) FROM numbered)) + 1)::INTEGER AS valid_to
FROM runs
GROUP BY provider_id, provider_tier, is_network, contract_rate_pct, run
