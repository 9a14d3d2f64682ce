SELECT * FROM clean_utility_tariffs
