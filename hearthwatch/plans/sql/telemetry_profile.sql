SELECT metric_type, unit_of_measure, COUNT(*) AS readings, COUNT(*) FILTER (WHERE metric_value IS NULL) AS null_values,
  MIN(metric_value) AS min_value, MAX(metric_value) AS max_value, AVG(metric_value) AS mean_value,
  COUNT(DISTINCT device_id) AS devices
FROM clean_telemetry_readings GROUP BY metric_type, unit_of_measure
