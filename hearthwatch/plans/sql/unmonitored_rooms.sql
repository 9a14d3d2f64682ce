SELECT room_id, property_id, MIN(room_name) AS room_name FROM clean_rooms r
WHERE property_id IN (SELECT property_id FROM clean_home_properties WHERE property_id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM clean_devices d WHERE d.room_id = r.room_id)
GROUP BY room_id, property_id
