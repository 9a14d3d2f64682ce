SELECT * FROM hourly_trend_v ORDER BY event_hour ASC NULLS LAST
