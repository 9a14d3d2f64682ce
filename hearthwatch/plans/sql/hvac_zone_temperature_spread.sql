WITH daily AS (
  SELECT room_id, CAST("timestamp" AS DATE) AS event_date, AVG(metric_value) AS mean_c
  FROM located_rows WHERE metric_type = 'Temperature' AND "timestamp" IS NOT NULL AND metric_value IS NOT NULL
  GROUP BY 1, 2
), zones AS (
  SELECT DISTINCT property_id, hvac_zone_id, room_id FROM clean_rooms WHERE hvac_zone_id <> ''
)
SELECT property_id, hvac_zone_id, event_date, COUNT(*) AS rooms, MIN(mean_c) AS coldest_c, MAX(mean_c) AS warmest_c,
  round(MAX(mean_c) - MIN(mean_c), 6) AS spread_c
FROM zones z JOIN daily d ON d.room_id = z.room_id WHERE isfinite(mean_c) GROUP BY 1, 2, 3
