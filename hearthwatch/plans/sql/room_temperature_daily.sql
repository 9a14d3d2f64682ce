SELECT room_id, CAST("timestamp" AS DATE) AS event_date, COUNT(*) AS readings,
  MIN(metric_value) AS min_c, MAX(metric_value) AS max_c, AVG(metric_value) AS mean_c
FROM located_rows WHERE metric_type = 'Temperature' AND "timestamp" IS NOT NULL AND metric_value IS NOT NULL
GROUP BY 1, 2
