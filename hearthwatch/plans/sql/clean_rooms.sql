SELECT * FROM clean_rooms
