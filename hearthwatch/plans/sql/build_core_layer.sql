SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM clean_customers
UNION ALL
SELECT 'home_properties' AS table_name, COUNT(*) AS row_count FROM clean_home_properties
UNION ALL
SELECT 'rooms' AS table_name, COUNT(*) AS row_count FROM clean_rooms
UNION ALL
SELECT 'devices' AS table_name, COUNT(*) AS row_count FROM clean_devices
UNION ALL
SELECT 'firmware_releases' AS table_name, COUNT(*) AS row_count FROM clean_firmware_releases
UNION ALL
SELECT 'utility_tariffs' AS table_name, COUNT(*) AS row_count FROM clean_utility_tariffs
UNION ALL
SELECT 'invoices' AS table_name, COUNT(*) AS row_count FROM clean_invoices
UNION ALL
SELECT 'telemetry_readings' AS table_name, COUNT(*) AS row_count FROM clean_telemetry_readings
UNION ALL
SELECT 'device_alert_logs' AS table_name, COUNT(*) AS row_count FROM clean_device_alert_logs
