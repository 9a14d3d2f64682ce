SELECT device_id, COUNT(*) AS readings, MAX("timestamp") AS last_seen
FROM clean_telemetry_readings GROUP BY device_id
