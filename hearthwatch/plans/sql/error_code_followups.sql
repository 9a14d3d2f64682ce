WITH alerts AS (
  SELECT * FROM (SELECT DISTINCT * FROM clean_device_alert_logs) WHERE "timestamp" IS NOT NULL AND error_code IS NOT NULL
), firsts AS (
  SELECT a.alert_id, a.error_code, a."timestamp", a.device_id, a.security_level, a.resolved_at, b.error_code AS next_code,
    MIN(b."timestamp") AS next_at
  FROM alerts a JOIN alerts b ON b.device_id = a.device_id AND b."timestamp" > a."timestamp"
    AND b."timestamp" <= a."timestamp" + INTERVAL 24 HOUR
  GROUP BY ALL
)
SELECT f.error_code, next_code, t.alerts, COUNT(*) AS followed, COUNT(*) / t.alerts AS share, AVG(epoch_us(next_at) - epoch_us("timestamp")) / 60000000 AS mean_lag_minutes
FROM firsts f JOIN (SELECT error_code, COUNT(*) AS alerts FROM alerts GROUP BY 1) t ON t.error_code = f.error_code
GROUP BY 1, 2, 3
