-- The distinct updates of the three counters.
SELECT DISTINCT *
FROM metric_events
WHERE metric IN ('model_predictions_total', 's3_operations_total', 'lambda_invocations_total')
