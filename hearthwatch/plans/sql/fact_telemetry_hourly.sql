SELECT * FROM fact_hourly
