SELECT device_id, COUNT(*) AS alerts,
  COUNT(*) FILTER (WHERE security_level = 'Info') AS info,
  COUNT(*) FILTER (WHERE security_level = 'Warning') AS warning,
  COUNT(*) FILTER (WHERE security_level = 'Critical') AS critical,
  COUNT(*) FILTER (WHERE resolved_at IS NULL) AS unresolved,
  MAX("timestamp") AS last_alert
FROM clean_device_alert_logs GROUP BY device_id
