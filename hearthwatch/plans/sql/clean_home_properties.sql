SELECT * FROM clean_home_properties
