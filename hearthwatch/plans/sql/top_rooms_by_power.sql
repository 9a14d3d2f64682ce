WITH per_room AS (
  SELECT property_id, room_id, SUM(total_power_kwh) AS total_power_kwh FROM matched_pairs
  WHERE total_power_kwh IS NOT NULL GROUP BY property_id, room_id
), ranked AS (
  SELECT property_id, row_number() OVER (PARTITION BY property_id ORDER BY total_power_kwh DESC, room_id ASC) AS room_rank,
    room_id, total_power_kwh FROM per_room
)
SELECT property_id, room_rank, room_id, total_power_kwh FROM ranked WHERE room_rank <= 3
