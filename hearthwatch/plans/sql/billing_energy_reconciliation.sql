WITH billed AS (
  SELECT customer_id, CAST(date_trunc('month', billing_period_start) AS DATE) AS month, SUM(amount_due) AS billed
  FROM clean_invoices GROUP BY 1, 2
), reported AS (
  SELECT p.customer_id, CAST(date_trunc('month', f.event_hour) AS DATE) AS month, SUM(f.total_power_kwh) AS kwh
  FROM fact_hourly f JOIN clean_rooms r ON r.room_id = f.room_id
  JOIN clean_home_properties p ON p.property_id = r.property_id
  WHERE f.total_power_kwh IS NOT NULL AND f.event_hour IS NOT NULL GROUP BY 1, 2
)
SELECT COALESCE(b.customer_id, r.customer_id) AS customer_id, CAST(COALESCE(b.month, r.month) AS DATE) AS month,
  b.billed, r.kwh
FROM billed b FULL OUTER JOIN reported r ON r.customer_id = b.customer_id AND r.month = b.month
