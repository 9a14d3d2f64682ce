SELECT property_id, MIN(customer_id) AS customer_id FROM clean_home_properties p
WHERE NOT EXISTS (SELECT 1 FROM clean_rooms r WHERE r.property_id = p.property_id)
GROUP BY property_id
