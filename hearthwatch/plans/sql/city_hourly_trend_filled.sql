WITH per_hour AS (
  SELECT city, event_hour, AVG(avg_temperature_c) AS average_temp, SUM(total_power_kwh) AS aggregate_power
  FROM matched_pairs GROUP BY city, event_hour
), spine AS (
  SELECT city, unnest(generate_series(min(event_hour), max(event_hour), INTERVAL 1 HOUR)) AS event_hour
  FROM per_hour GROUP BY city
), resampled AS (
  SELECT s.city, s.event_hour, p.average_temp, p.aggregate_power
  FROM spine s LEFT JOIN per_hour p ON p.city IS NOT DISTINCT FROM s.city AND p.event_hour = s.event_hour
), around AS (
  SELECT city, event_hour, average_temp, aggregate_power,
    last_value(CASE WHEN average_temp IS NOT NULL THEN epoch(event_hour) END IGNORE NULLS) OVER (PARTITION BY city ORDER BY event_hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_t_average_temp,
    last_value(average_temp IGNORE NULLS) OVER (PARTITION BY city ORDER BY event_hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_v_average_temp,
    first_value(CASE WHEN average_temp IS NOT NULL THEN epoch(event_hour) END IGNORE NULLS) OVER (PARTITION BY city ORDER BY event_hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_t_average_temp,
    first_value(average_temp IGNORE NULLS) OVER (PARTITION BY city ORDER BY event_hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_v_average_temp,
    last_value(CASE WHEN aggregate_power IS NOT NULL THEN epoch(event_hour) END IGNORE NULLS) OVER (PARTITION BY city ORDER BY event_hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_t_aggregate_power,
    last_value(aggregate_power IGNORE NULLS) OVER (PARTITION BY city ORDER BY event_hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_v_aggregate_power,
    first_value(CASE WHEN aggregate_power IS NOT NULL THEN epoch(event_hour) END IGNORE NULLS) OVER (PARTITION BY city ORDER BY event_hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_t_aggregate_power,
    first_value(aggregate_power IGNORE NULLS) OVER (PARTITION BY city ORDER BY event_hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_v_aggregate_power
  FROM resampled
)
SELECT city, event_hour,
  CASE WHEN average_temp IS NOT NULL THEN average_temp
    WHEN prev_t_average_temp IS NULL THEN NULL
    WHEN next_t_average_temp IS NULL THEN prev_v_average_temp
    ELSE prev_v_average_temp + (next_v_average_temp - prev_v_average_temp) * (epoch(event_hour) - prev_t_average_temp) / (next_t_average_temp - prev_t_average_temp) END AS average_temp,
  CASE WHEN aggregate_power IS NOT NULL THEN aggregate_power
    WHEN prev_t_aggregate_power IS NULL THEN NULL
    WHEN next_t_aggregate_power IS NULL THEN prev_v_aggregate_power
    ELSE prev_v_aggregate_power + (next_v_aggregate_power - prev_v_aggregate_power) * (epoch(event_hour) - prev_t_aggregate_power) / (next_t_aggregate_power - prev_t_aggregate_power) END AS aggregate_power
FROM around
