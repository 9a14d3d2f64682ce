WITH counts AS (
  SELECT device_id, COUNT(*) AS alerts FROM clean_device_alert_logs GROUP BY device_id
  ORDER BY alerts DESC, device_id ASC LIMIT 10
), attrs AS (
  SELECT device_id, MIN(device_model) AS device_model, MIN(room_id) AS room_id FROM clean_devices GROUP BY device_id
)
SELECT c.device_id, c.alerts, a.device_model, a.room_id
FROM counts c LEFT JOIN attrs a ON a.device_id = c.device_id
ORDER BY c.alerts DESC, c.device_id ASC
