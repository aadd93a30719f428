-- needs: alert_metrics_batch
-- The ten busiest sliding windows.
SELECT CAST(row_number() OVER (ORDER BY num_of_rows DESC, window_start) AS INTEGER) AS rank, *
FROM alert_metrics_batch
ORDER BY num_of_rows DESC, window_start
LIMIT 10
