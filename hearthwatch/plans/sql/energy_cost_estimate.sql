WITH rates AS (
  SELECT postal_code, CAST(effective_from AS TIMESTAMP) AS effective_from, rate_per_kwh FROM clean_utility_tariffs
  WHERE rate_per_kwh IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY postal_code, effective_from ORDER BY tariff_id DESC) = 1
), pairs AS (
  SELECT property_id, postal_code, event_hour, total_power_kwh FROM matched_pairs WHERE total_power_kwh IS NOT NULL
), priced AS (
  SELECT p.property_id, p.event_hour, p.total_power_kwh, r.rate_per_kwh
  FROM pairs p ASOF LEFT JOIN rates r ON p.postal_code = r.postal_code AND p.event_hour >= r.effective_from
)
SELECT property_id, CAST(event_hour AS DATE) AS event_date, SUM(total_power_kwh) AS kwh,
  SUM(total_power_kwh * rate_per_kwh) AS cost,
  COALESCE(SUM(total_power_kwh) FILTER (WHERE rate_per_kwh IS NULL), 0.0) AS uncosted_kwh
FROM priced GROUP BY 1, 2
