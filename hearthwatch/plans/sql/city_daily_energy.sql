SELECT city, CAST(event_hour AS DATE) AS event_date, SUM(total_power_kwh) AS total_power_kwh,
  COUNT(DISTINCT device_id) AS devices, COUNT(DISTINCT property_id) AS properties
FROM matched_pairs GROUP BY 1, 2
