SELECT DISTINCT * FROM clean_telemetry_readings
