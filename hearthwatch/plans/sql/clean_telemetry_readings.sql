SELECT * FROM clean_telemetry_readings
