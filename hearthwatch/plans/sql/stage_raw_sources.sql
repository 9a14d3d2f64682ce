SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM customers
UNION ALL
SELECT 'home_properties' AS table_name, COUNT(*) AS row_count FROM home_properties
UNION ALL
SELECT 'rooms' AS table_name, COUNT(*) AS row_count FROM rooms
UNION ALL
SELECT 'devices' AS table_name, COUNT(*) AS row_count FROM devices
UNION ALL
SELECT 'firmware_releases' AS table_name, COUNT(*) AS row_count FROM firmware_releases
UNION ALL
SELECT 'utility_tariffs' AS table_name, COUNT(*) AS row_count FROM utility_tariffs
UNION ALL
SELECT 'invoices' AS table_name, COUNT(*) AS row_count FROM invoices
UNION ALL
SELECT 'telemetry_readings' AS table_name, COUNT(*) AS row_count FROM telemetry_readings
UNION ALL
SELECT 'device_alert_logs' AS table_name, COUNT(*) AS row_count FROM device_alert_logs
