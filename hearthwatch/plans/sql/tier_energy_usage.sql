SELECT c.billing_tier, COUNT(DISTINCT c.customer_id) AS customers, SUM(f.total_power_kwh) AS total_power_kwh
FROM fact_hourly f
JOIN clean_rooms r ON r.room_id = f.room_id
JOIN clean_home_properties p ON p.property_id = r.property_id
JOIN clean_customers c ON c.customer_id = p.customer_id
WHERE f.total_power_kwh IS NOT NULL
GROUP BY c.billing_tier
