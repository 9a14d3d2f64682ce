SELECT security_level, COUNT(*) AS alerts,
  COUNT(*) FILTER (WHERE "timestamp" IS NOT NULL AND resolved_at IS NOT NULL) AS resolved,
  AVG(epoch_us(resolved_at) - epoch_us("timestamp")) / 60000000.0 AS mean_minutes,
  MAX(epoch_us(resolved_at) - epoch_us("timestamp")) / 60000000.0 AS max_minutes
FROM clean_device_alert_logs GROUP BY security_level
