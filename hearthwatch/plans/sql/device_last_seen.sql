WITH reg AS (
  SELECT device_id, MAX(hardware_status) AS hardware_status FROM clean_devices GROUP BY device_id
), seen AS (
  SELECT device_id, COUNT(*) AS readings, MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen
  FROM clean_telemetry_readings GROUP BY device_id
)
SELECT reg.device_id, reg.hardware_status, COALESCE(seen.readings, 0) AS readings, seen.first_seen, seen.last_seen
FROM reg LEFT JOIN seen ON seen.device_id = reg.device_id
