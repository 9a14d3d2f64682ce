SELECT * FROM property_hourly_v
