SELECT security_level, COUNT(*) AS alert_count, COUNT(*) FILTER (WHERE resolved_at IS NULL) AS active_unresolved
FROM clean_device_alert_logs GROUP BY security_level
ORDER BY alert_count DESC, security_level ASC NULLS LAST
