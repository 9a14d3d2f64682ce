SELECT room_id, CAST(event_hour AS DATE) AS event_date, COUNT(DISTINCT event_hour) AS observed_hours,
  COUNT(DISTINCT event_hour) FILTER (WHERE motion_triggered_count > 0) AS motion_hours
FROM fact_hourly WHERE event_hour IS NOT NULL AND motion_triggered_count IS NOT NULL GROUP BY 1, 2
