WITH r AS (
  SELECT device_id, "timestamp" FROM clean_telemetry_readings WHERE "timestamp" IS NOT NULL
), flagged AS (
  SELECT device_id, "timestamp",
    CASE WHEN lag("timestamp") OVER w IS NULL
      OR epoch("timestamp") - epoch(lag("timestamp") OVER w) > 3600 THEN 1 ELSE 0 END AS new_burst
  FROM r WINDOW w AS (PARTITION BY device_id ORDER BY "timestamp")
), numbered AS (
  SELECT *, SUM(new_burst) OVER (PARTITION BY device_id ORDER BY "timestamp", new_burst DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM flagged
), bursts AS (
  SELECT device_id, burst, MIN("timestamp") AS burst_start, MAX("timestamp") AS burst_end FROM numbered GROUP BY 1, 2
), gaps AS (
  SELECT device_id, burst_end,
    (epoch(lead(burst_start) OVER (PARTITION BY device_id ORDER BY burst_start)) - epoch(burst_end)) / 3600.0 AS silence
  FROM bursts
), per AS (
  SELECT device_id, COUNT(*) AS reporting_bursts, COUNT(silence) AS silences,
    MAX(silence) AS longest_silence_hours, MAX(burst_end) AS last_reading
  FROM gaps GROUP BY 1
)
SELECT d.device_id, COALESCE(per.reporting_bursts, 0) AS reporting_bursts, COALESCE(per.silences, 0) AS silences,
  per.longest_silence_hours, per.last_reading
FROM (SELECT DISTINCT device_id FROM clean_devices WHERE device_id IS NOT NULL) d
LEFT JOIN per ON per.device_id = d.device_id
