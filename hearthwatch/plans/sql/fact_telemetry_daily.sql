SELECT device_id, room_id, CAST("timestamp" AS DATE) AS event_date,
  COUNT(reading_id) AS total_readings_sent,
  AVG(CASE WHEN metric_type = 'Temperature' THEN metric_value END) AS avg_temperature_c,
  SUM(CASE WHEN metric_type = 'Power_Usage' THEN metric_value END) AS total_power_kwh,
  MAX(CASE WHEN metric_type = 'Motion_Detected' THEN metric_value END) AS motion_max
FROM located_rows GROUP BY 1, 2, 3
