SELECT d.device_model, a.error_code, COUNT(*) AS alerts,
  COUNT(*) FILTER (WHERE a.resolved_at IS NULL) AS unresolved,
  COUNT(*) FILTER (WHERE a.resolved_at IS NULL) / COUNT(*) AS unresolved_share
FROM clean_device_alert_logs a JOIN clean_devices d ON d.device_id = a.device_id
GROUP BY d.device_model, a.error_code
