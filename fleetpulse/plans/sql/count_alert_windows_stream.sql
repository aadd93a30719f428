-- needs: alert_metrics_batch
-- With every stage fed its whole input in one micro-batch, the stream ends with the batch result.
SELECT * FROM alert_metrics_batch
