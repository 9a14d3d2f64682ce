SELECT s.event_hour FROM trend_spine s
WHERE NOT EXISTS (SELECT 1 FROM hourly_trend_v t WHERE t.event_hour = s.event_hour)
ORDER BY s.event_hour
