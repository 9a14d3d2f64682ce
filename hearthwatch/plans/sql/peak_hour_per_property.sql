WITH per_hour AS (
  SELECT property_id, hour_of_day, SUM(total_power_kwh) AS kwh FROM matched_pairs
  WHERE total_power_kwh IS NOT NULL GROUP BY property_id, hour_of_day
)
SELECT property_id, hour_of_day AS peak_hour_of_day, kwh AS peak_power_kwh FROM per_hour
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY kwh DESC, hour_of_day ASC) = 1
