SELECT s.event_hour, t.average_temp, t.aggregate_power
FROM trend_spine s LEFT JOIN hourly_trend_v t ON t.event_hour = s.event_hour
ORDER BY s.event_hour
