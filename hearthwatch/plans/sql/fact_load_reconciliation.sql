WITH places AS (
  SELECT d.device_id, COUNT(*) AS matches FROM clean_devices d JOIN clean_rooms r ON r.room_id = d.room_id GROUP BY 1
), received AS (
  SELECT CAST("timestamp" AS DATE) AS event_date, COUNT(*) AS received,
    COUNT(*) FILTER (WHERE matches IS NULL) AS lost, COUNT(*) FILTER (WHERE matches > 1) AS multiplied,
    SUM(metric_value) FILTER (WHERE metric_type = 'Power_Usage') AS received_kwh
  FROM clean_telemetry_readings t LEFT JOIN places p ON p.device_id = t.device_id GROUP BY 1
), loaded AS (
  SELECT CAST(event_hour AS DATE) AS event_date, SUM(total_readings_sent) AS in_fact, SUM(total_power_kwh) AS fact_kwh
  FROM fact_hourly GROUP BY 1
)
SELECT r.event_date, received, lost, multiplied, CAST(COALESCE(in_fact, 0) AS BIGINT) AS in_fact, received_kwh, fact_kwh
FROM received r LEFT JOIN loaded l ON l.event_date IS NOT DISTINCT FROM r.event_date
