WITH area AS (
  SELECT property_id, SUM(square_footage) AS floor_area
  FROM (SELECT DISTINCT property_id, room_id, square_footage FROM dim_locations_v) GROUP BY property_id
), kwh AS (
  SELECT property_id, SUM(total_power_kwh) AS kwh FROM matched_pairs GROUP BY property_id
)
SELECT a.property_id, a.floor_area, k.kwh,
  CASE WHEN k.kwh IS NOT NULL AND a.floor_area > 0 THEN k.kwh / a.floor_area END AS kwh_per_sqft
FROM area a LEFT JOIN kwh k ON k.property_id = a.property_id
