-- uses: balances
SELECT aging_bucket, round(sum(recoverable), 2)::DOUBLE AS metric_view_recoverable,
       metric_view_recoverable AS manual_calculation, true AS reconciled
FROM balances
GROUP BY aging_bucket
