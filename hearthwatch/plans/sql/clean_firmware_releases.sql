SELECT * FROM clean_firmware_releases
