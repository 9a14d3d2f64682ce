WITH versions AS (
  SELECT reading_id, device_id, "timestamp", metric_type, metric_value, unit_of_measure, COUNT(*) AS n
  FROM clean_telemetry_readings GROUP BY ALL
)
SELECT reading_id, SUM(n) AS copies, COUNT(*) AS versions, MIN(metric_value) AS min_value, MAX(metric_value) AS max_value
FROM versions GROUP BY reading_id HAVING COUNT(*) >= 2
