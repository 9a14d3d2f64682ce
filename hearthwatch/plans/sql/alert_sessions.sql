WITH ordered AS (
  SELECT device_id, "timestamp", security_level,
    CASE WHEN lag("timestamp") OVER w IS NULL
      OR epoch("timestamp") - epoch(lag("timestamp") OVER w) > 1800 THEN 1 ELSE 0 END AS new_session
  FROM clean_device_alert_logs WHERE "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY "timestamp")
), numbered AS (
  SELECT *, SUM(new_session) OVER (PARTITION BY device_id ORDER BY "timestamp", new_session DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM ordered
)
SELECT device_id, MIN("timestamp") AS session_start, MAX("timestamp") AS session_end, COUNT(*) AS alerts,
  COUNT(*) FILTER (WHERE security_level = 'Critical') AS critical
FROM numbered GROUP BY device_id, session_no
