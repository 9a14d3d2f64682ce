SELECT * FROM dim_locations_v
