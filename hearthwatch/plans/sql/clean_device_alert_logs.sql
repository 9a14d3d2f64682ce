SELECT * FROM clean_device_alert_logs
