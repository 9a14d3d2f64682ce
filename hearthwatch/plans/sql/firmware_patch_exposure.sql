WITH per_device AS (
  SELECT device_model, device_id, MAX(CASE WHEN COALESCE(running_critical_patch, false) THEN 1 ELSE 0 END) AS patched
  FROM dim_devices_v GROUP BY device_model, device_id
), counts AS (
  SELECT device_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE security_level = 'Critical') AS c
  FROM clean_device_alert_logs GROUP BY device_id
)
SELECT p.device_model, COUNT(p.device_id) AS devices, COUNT(*) FILTER (WHERE p.patched = 0) AS exposed_devices,
  COALESCE(SUM(c.n) FILTER (WHERE p.patched = 0), 0) AS exposed_alerts,
  COALESCE(SUM(c.c) FILTER (WHERE p.patched = 0), 0) AS exposed_critical_alerts,
  COUNT(*) FILTER (WHERE p.patched = 0) / COUNT(p.device_id) AS exposed_share
FROM per_device p LEFT JOIN counts c ON c.device_id = p.device_id
GROUP BY p.device_model
