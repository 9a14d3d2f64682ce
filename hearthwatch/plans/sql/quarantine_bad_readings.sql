SELECT reading_id, device_id, "timestamp", metric_value,
  CASE WHEN "timestamp" IS NULL THEN 'no_timestamp' WHEN metric_value IS NULL THEN 'no_value'
    WHEN device_id NOT IN (SELECT device_id FROM clean_devices WHERE device_id IS NOT NULL) THEN 'unknown_device'
    ELSE 'ok' END AS reason
FROM clean_telemetry_readings
