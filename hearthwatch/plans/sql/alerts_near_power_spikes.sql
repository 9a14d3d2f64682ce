WITH spikes AS (
  SELECT alert_id, device_id, date_trunc('hour', "timestamp") AS alert_hour
  FROM clean_device_alert_logs WHERE error_code = 'ERR_VOLTAGE_SPIKE' AND "timestamp" IS NOT NULL
), power AS (
  SELECT device_id, event_hour, SUM(total_power_kwh) AS kwh FROM fact_hourly
  WHERE total_power_kwh IS NOT NULL AND event_hour IS NOT NULL GROUP BY device_id, event_hour
)
SELECT s.alert_id, s.device_id, s.alert_hour, p1.kwh AS power_same_hour, p2.kwh AS power_prev_hour
FROM spikes s
LEFT JOIN power p1 ON p1.device_id = s.device_id AND p1.event_hour = s.alert_hour
LEFT JOIN power p2 ON p2.device_id = s.device_id AND p2.event_hour = s.alert_hour - INTERVAL 1 HOUR
