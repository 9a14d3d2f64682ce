SELECT firmware_version, running_critical_patch, COUNT(*) AS device_rows, COUNT(DISTINCT device_id) AS devices
FROM dim_devices_v GROUP BY 1, 2 ORDER BY device_rows DESC, firmware_version ASC NULLS LAST
