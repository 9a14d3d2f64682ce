SELECT
  (SELECT COUNT(*) FROM dim_locations_v) AS locations,
  (SELECT COUNT(*) FROM dim_devices_v) AS devices,
  (SELECT COUNT(*) FROM fact_hourly) AS facts
