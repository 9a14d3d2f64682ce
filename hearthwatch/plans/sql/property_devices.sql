SELECT p.property_id, p.postal_code, r.room_id, d.device_id
FROM clean_home_properties p
LEFT JOIN clean_rooms r ON r.property_id = p.property_id
LEFT JOIN clean_devices d ON d.room_id = r.room_id
