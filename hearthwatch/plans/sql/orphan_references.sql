SELECT 'home_properties.customer_id' AS relationship, COUNT(*) AS child_rows, COUNT(*) FILTER (WHERE ch.customer_id IS NULL) AS null_refs,
  COUNT(*) FILTER (WHERE ch.customer_id IS NOT NULL AND ch.customer_id NOT IN (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL)) AS orphan_rows
FROM clean_home_properties ch
UNION ALL
SELECT 'invoices.customer_id' AS relationship, COUNT(*) AS child_rows, COUNT(*) FILTER (WHERE ch.customer_id IS NULL) AS null_refs,
  COUNT(*) FILTER (WHERE ch.customer_id IS NOT NULL AND ch.customer_id NOT IN (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL)) AS orphan_rows
FROM clean_invoices ch
UNION ALL
SELECT 'rooms.property_id' AS relationship, COUNT(*) AS child_rows, COUNT(*) FILTER (WHERE ch.property_id IS NULL) AS null_refs,
  COUNT(*) FILTER (WHERE ch.property_id IS NOT NULL AND ch.property_id NOT IN (SELECT property_id FROM clean_home_properties WHERE property_id IS NOT NULL)) AS orphan_rows
FROM clean_rooms ch
UNION ALL
SELECT 'devices.room_id' AS relationship, COUNT(*) AS child_rows, COUNT(*) FILTER (WHERE ch.room_id IS NULL) AS null_refs,
  COUNT(*) FILTER (WHERE ch.room_id IS NOT NULL AND ch.room_id NOT IN (SELECT room_id FROM clean_rooms WHERE room_id IS NOT NULL)) AS orphan_rows
FROM clean_devices ch
UNION ALL
SELECT 'devices.firmware_id' AS relationship, COUNT(*) AS child_rows, COUNT(*) FILTER (WHERE ch.firmware_id IS NULL) AS null_refs,
  COUNT(*) FILTER (WHERE ch.firmware_id IS NOT NULL AND ch.firmware_id NOT IN (SELECT firmware_id FROM clean_firmware_releases WHERE firmware_id IS NOT NULL)) AS orphan_rows
FROM clean_devices ch
UNION ALL
SELECT 'telemetry_readings.device_id' AS relationship, COUNT(*) AS child_rows, COUNT(*) FILTER (WHERE ch.device_id IS NULL) AS null_refs,
  COUNT(*) FILTER (WHERE ch.device_id IS NOT NULL AND ch.device_id NOT IN (SELECT device_id FROM clean_devices WHERE device_id IS NOT NULL)) AS orphan_rows
FROM clean_telemetry_readings ch
UNION ALL
SELECT 'device_alert_logs.device_id' AS relationship, COUNT(*) AS child_rows, COUNT(*) FILTER (WHERE ch.device_id IS NULL) AS null_refs,
  COUNT(*) FILTER (WHERE ch.device_id IS NOT NULL AND ch.device_id NOT IN (SELECT device_id FROM clean_devices WHERE device_id IS NOT NULL)) AS orphan_rows
FROM clean_device_alert_logs ch
UNION ALL
SELECT 'home_properties.postal_code' AS relationship, COUNT(*) AS child_rows, COUNT(*) FILTER (WHERE ch.postal_code IS NULL) AS null_refs,
  COUNT(*) FILTER (WHERE ch.postal_code IS NOT NULL AND ch.postal_code NOT IN (SELECT postal_code FROM clean_utility_tariffs WHERE postal_code IS NOT NULL)) AS orphan_rows
FROM clean_home_properties ch
