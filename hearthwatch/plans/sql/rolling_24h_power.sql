SELECT property_id, event_hour, SUM(total_power_kwh) OVER (
  PARTITION BY property_id ORDER BY event_hour RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW) AS power_24h
FROM property_hourly_v
