SELECT * FROM dim_devices_v
