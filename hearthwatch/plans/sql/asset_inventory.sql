SELECT
  (SELECT COUNT(*) FROM customers) AS total_customers,
  (SELECT COUNT(*) FROM home_properties) AS total_properties,
  (SELECT COUNT(*) FROM devices) AS total_devices,
  (SELECT COUNT(*) FROM telemetry_readings) AS total_logs
