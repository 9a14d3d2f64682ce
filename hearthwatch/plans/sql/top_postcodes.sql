SELECT p.postal_code, COUNT(DISTINCT p.property_id) AS property_count, COUNT(d.device_id) AS device_count
FROM clean_home_properties p
LEFT JOIN clean_rooms r ON r.property_id = p.property_id
LEFT JOIN clean_devices d ON d.room_id = r.room_id
GROUP BY p.postal_code
ORDER BY device_count DESC, postal_code ASC NULLS LAST
LIMIT 5
