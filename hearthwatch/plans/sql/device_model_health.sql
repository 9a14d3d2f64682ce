WITH md AS (
  SELECT device_model, device_id, MAX(CASE WHEN hardware_status = 'Offline' THEN 1 ELSE 0 END) AS offline
  FROM clean_devices GROUP BY device_model, device_id
), al AS (
  SELECT device_id, COUNT(*) AS n FROM clean_device_alert_logs GROUP BY device_id
)
SELECT md.device_model, COUNT(md.device_id) AS devices, COUNT(*) FILTER (WHERE md.offline = 1) AS offline_devices,
  COALESCE(SUM(al.n), 0) AS alerts, COALESCE(SUM(al.n), 0) / COUNT(md.device_id) AS alerts_per_device
FROM md LEFT JOIN al ON al.device_id = md.device_id GROUP BY md.device_model
