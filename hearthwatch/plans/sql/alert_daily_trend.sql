SELECT CAST("timestamp" AS DATE) AS event_date, security_level, COUNT(*) AS alerts,
  COUNT(*) FILTER (WHERE resolved_at IS NULL) AS unresolved
FROM clean_device_alert_logs GROUP BY 1, 2
ORDER BY event_date ASC NULLS LAST, security_level ASC NULLS LAST
