WITH chain AS (
  SELECT p.customer_id, p.property_id, r.room_id, d.device_id
  FROM clean_home_properties p
  LEFT JOIN clean_rooms r ON r.property_id = p.property_id
  LEFT JOIN clean_devices d ON d.room_id = r.room_id
), per AS (
  SELECT customer_id, COUNT(DISTINCT property_id) AS properties, COUNT(DISTINCT room_id) AS rooms,
    COUNT(DISTINCT device_id) AS devices FROM chain GROUP BY customer_id
)
SELECT c.customer_id, COALESCE(per.properties, 0) AS properties, COALESCE(per.rooms, 0) AS rooms,
  COALESCE(per.devices, 0) AS devices
FROM (SELECT DISTINCT customer_id FROM clean_customers) c LEFT JOIN per ON per.customer_id = c.customer_id
