-- needs: alert_metrics_batch, stream_late_alert_metrics
-- Complete window counts against what the streaming counter keeps.
SELECT b.window_start, b.window_end, b.num_of_rows AS batch_rows,
       coalesce(s.num_of_rows, 0) AS stream_rows,
       greatest(b.num_of_rows - coalesce(s.num_of_rows, 0), 0) AS lost_rows
FROM alert_metrics_batch b LEFT JOIN stream_late_alert_metrics s ON s.window_start = b.window_start
