WITH temps AS (
  SELECT * FROM clean_telemetry_readings WHERE metric_type = 'Temperature' AND metric_value IS NOT NULL
), stats AS (
  SELECT device_id, AVG(metric_value) AS mu, stddev_pop(metric_value) AS sd FROM temps GROUP BY device_id
)
SELECT t.reading_id, t.device_id, t."timestamp", t.metric_value, (t.metric_value - s.mu) / s.sd AS z
FROM temps t JOIN stats s ON s.device_id = t.device_id
WHERE s.sd > 0 AND abs(t.metric_value - s.mu) > 3 * s.sd
