SELECT security_level, COUNT(*) AS total_count FROM clean_device_alert_logs GROUP BY security_level
