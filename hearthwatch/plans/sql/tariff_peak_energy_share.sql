WITH rates AS (
  SELECT postal_code, CAST(effective_from AS TIMESTAMP) AS effective_from, is_peak_pricing FROM clean_utility_tariffs
  WHERE rate_per_kwh IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY postal_code, effective_from ORDER BY tariff_id DESC) = 1
), hourly AS (
  SELECT property_id, postal_code, event_hour, SUM(total_power_kwh) AS kwh FROM matched_pairs
  WHERE total_power_kwh IS NOT NULL GROUP BY 1, 2, 3
), priced AS (
  SELECT h.property_id, h.event_hour, h.kwh, r.is_peak_pricing
  FROM hourly h ASOF LEFT JOIN rates r ON h.postal_code = r.postal_code AND h.event_hour >= r.effective_from
), per AS (
  SELECT property_id, CAST(date_trunc('month', event_hour) AS DATE) AS month, SUM(kwh) AS kwh,
    COALESCE(SUM(kwh) FILTER (WHERE is_peak_pricing), 0.0) AS peak_kwh,
    COALESCE(SUM(kwh) FILTER (WHERE is_peak_pricing IS NULL), 0.0) AS unpriced_kwh
  FROM priced GROUP BY 1, 2
)
SELECT property_id, month, kwh, peak_kwh, unpriced_kwh,
  CASE WHEN kwh - unpriced_kwh > 0 THEN peak_kwh / (kwh - unpriced_kwh) END AS peak_share
FROM per
