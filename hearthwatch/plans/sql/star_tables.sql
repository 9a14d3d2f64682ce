-- Star-schema views shared by the reference queries (DuckDB dialect).
located_rows AS (
  SELECT r.reading_id, r.device_id, d.room_id, rm.property_id, r."timestamp", r.metric_type, r.metric_value
  FROM clean_telemetry_readings r
  JOIN clean_devices d ON d.device_id = r.device_id
  JOIN clean_rooms rm ON rm.room_id = d.room_id
),
fact_hourly AS (
  SELECT
    md5(device_id || '_' || strftime(event_hour, '%Y-%m-%d %H:%M:%S') || '+00') AS fact_key,
    device_id, room_id, event_hour,
    CAST(hour(event_hour) AS BIGINT) AS hour_of_day,
    CAST(dayofweek(event_hour) AS BIGINT) AS day_of_week,
    total_readings_sent, avg_temperature_c, total_power_kwh, motion_triggered_count
  FROM (
    SELECT device_id, room_id, date_trunc('hour', "timestamp") AS event_hour,
      COUNT(reading_id) AS total_readings_sent,
      -- mean from an exact sum of decimals
      round(CAST(SUM(CASE WHEN metric_type = 'Temperature' THEN CAST(metric_value AS DECIMAL(28,12)) END) AS DOUBLE)
        / COUNT(CASE WHEN metric_type = 'Temperature' THEN metric_value END) * 100) / 100 AS avg_temperature_c,
      round(SUM(CASE WHEN metric_type = 'Power_Usage' THEN metric_value END) * 10000) / 10000 AS total_power_kwh,
      MAX(CASE WHEN metric_type = 'Motion_Detected' THEN metric_value END) AS motion_triggered_count
    FROM located_rows
    GROUP BY device_id, room_id, date_trunc('hour', "timestamp")
  )
),
dim_locations_v AS (
  SELECT rm.room_id, p.property_id, p.property_name, p.property_type, p.city, p.postal_code,
    rm.room_name, rm.floor_number, rm.square_footage
  FROM clean_rooms rm JOIN clean_home_properties p ON p.property_id = rm.property_id
),
dim_devices_v AS (
  SELECT d.device_id, d.device_model, d.mac_address, d.serial_number,
    f.version_string AS firmware_version, f.is_critical_patch AS running_critical_patch
  FROM clean_devices d LEFT JOIN clean_firmware_releases f ON f.firmware_id = d.firmware_id
),
matched_pairs AS (
  SELECT f.*, l.property_id, l.city, l.postal_code
  FROM fact_hourly f JOIN dim_locations_v l ON l.room_id = f.room_id
  WHERE f.event_hour IS NOT NULL
),
hourly_trend_v AS (
  SELECT event_hour, AVG(avg_temperature_c) AS average_temp, SUM(total_power_kwh) AS aggregate_power
  FROM fact_hourly GROUP BY event_hour
),
trend_spine AS (
  SELECT unnest(generate_series(min(event_hour), max(event_hour), INTERVAL 1 HOUR)) AS event_hour
  FROM hourly_trend_v WHERE event_hour IS NOT NULL
),
property_hourly_v AS (
  SELECT property_id, event_hour, COUNT(*) AS device_hours, SUM(total_power_kwh) AS total_power_kwh,
    AVG(avg_temperature_c) AS average_temp
  FROM matched_pairs GROUP BY property_id, event_hour
)
