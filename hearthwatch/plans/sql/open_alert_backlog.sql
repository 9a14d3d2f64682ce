SELECT device_id, COUNT(*) AS open_alerts, MIN("timestamp") AS oldest_open,
  CASE MAX(CASE security_level WHEN 'Info' THEN 1 WHEN 'Warning' THEN 2 WHEN 'Critical' THEN 3 END)
    WHEN 3 THEN 'Critical' WHEN 2 THEN 'Warning' WHEN 1 THEN 'Info' END AS worst_level
FROM clean_device_alert_logs WHERE resolved_at IS NULL GROUP BY device_id
