SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM customers) AS "rows",
  (SELECT COUNT(DISTINCT customer_id) FROM customers) AS distinct_keys,
  (SELECT COUNT(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS repeated_keys,
  (SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS extra_copies
UNION ALL
SELECT 'home_properties' AS table_name, (SELECT COUNT(*) FROM home_properties) AS "rows",
  (SELECT COUNT(DISTINCT property_id) FROM home_properties) AS distinct_keys,
  (SELECT COUNT(*) FROM (SELECT property_id FROM home_properties WHERE property_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS repeated_keys,
  (SELECT COUNT(*) FROM home_properties) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM home_properties)) AS extra_copies
UNION ALL
SELECT 'rooms' AS table_name, (SELECT COUNT(*) FROM rooms) AS "rows",
  (SELECT COUNT(DISTINCT room_id) FROM rooms) AS distinct_keys,
  (SELECT COUNT(*) FROM (SELECT room_id FROM rooms WHERE room_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS repeated_keys,
  (SELECT COUNT(*) FROM rooms) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rooms)) AS extra_copies
UNION ALL
SELECT 'devices' AS table_name, (SELECT COUNT(*) FROM devices) AS "rows",
  (SELECT COUNT(DISTINCT device_id) FROM devices) AS distinct_keys,
  (SELECT COUNT(*) FROM (SELECT device_id FROM devices WHERE device_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS repeated_keys,
  (SELECT COUNT(*) FROM devices) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM devices)) AS extra_copies
UNION ALL
SELECT 'firmware_releases' AS table_name, (SELECT COUNT(*) FROM firmware_releases) AS "rows",
  (SELECT COUNT(DISTINCT firmware_id) FROM firmware_releases) AS distinct_keys,
  (SELECT COUNT(*) FROM (SELECT firmware_id FROM firmware_releases WHERE firmware_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS repeated_keys,
  (SELECT COUNT(*) FROM firmware_releases) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM firmware_releases)) AS extra_copies
UNION ALL
SELECT 'utility_tariffs' AS table_name, (SELECT COUNT(*) FROM utility_tariffs) AS "rows",
  (SELECT COUNT(DISTINCT tariff_id) FROM utility_tariffs) AS distinct_keys,
  (SELECT COUNT(*) FROM (SELECT tariff_id FROM utility_tariffs WHERE tariff_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS repeated_keys,
  (SELECT COUNT(*) FROM utility_tariffs) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM utility_tariffs)) AS extra_copies
UNION ALL
SELECT 'invoices' AS table_name, (SELECT COUNT(*) FROM invoices) AS "rows",
  (SELECT COUNT(DISTINCT invoice_id) FROM invoices) AS distinct_keys,
  (SELECT COUNT(*) FROM (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS repeated_keys,
  (SELECT COUNT(*) FROM invoices) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM invoices)) AS extra_copies
UNION ALL
SELECT 'telemetry_readings' AS table_name, (SELECT COUNT(*) FROM telemetry_readings) AS "rows",
  (SELECT COUNT(DISTINCT reading_id) FROM telemetry_readings) AS distinct_keys,
  (SELECT COUNT(*) FROM (SELECT reading_id FROM telemetry_readings WHERE reading_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS repeated_keys,
  (SELECT COUNT(*) FROM telemetry_readings) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM telemetry_readings)) AS extra_copies
UNION ALL
SELECT 'device_alert_logs' AS table_name, (SELECT COUNT(*) FROM device_alert_logs) AS "rows",
  (SELECT COUNT(DISTINCT alert_id) FROM device_alert_logs) AS distinct_keys,
  (SELECT COUNT(*) FROM (SELECT alert_id FROM device_alert_logs WHERE alert_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS repeated_keys,
  (SELECT COUNT(*) FROM device_alert_logs) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM device_alert_logs)) AS extra_copies
