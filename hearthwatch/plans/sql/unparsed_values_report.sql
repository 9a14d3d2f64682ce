SELECT 'firmware_releases.is_critical_patch' AS column_name, COUNT(*) AS "rows", COUNT(*) FILTER (WHERE is_critical_patch IS NULL) AS raw_nulls,
  COUNT(*) FILTER (WHERE is_critical_patch IS NOT NULL AND lower(is_critical_patch) NOT IN ('true', 'false')) AS lost_values,
  MIN(is_critical_patch) FILTER (WHERE is_critical_patch IS NOT NULL AND lower(is_critical_patch) NOT IN ('true', 'false')) AS sample_value
FROM staged_firmware_releases
UNION ALL
SELECT 'utility_tariffs.rate_per_kwh' AS column_name, COUNT(*) AS "rows", COUNT(*) FILTER (WHERE rate_per_kwh IS NULL) AS raw_nulls,
  COUNT(*) FILTER (WHERE rate_per_kwh IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(rate_per_kwh, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)') AND TRY_CAST(regexp_replace(rate_per_kwh, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) IS NOT NULL, false)) AS lost_values,
  MIN(rate_per_kwh) FILTER (WHERE rate_per_kwh IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(rate_per_kwh, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)') AND TRY_CAST(regexp_replace(rate_per_kwh, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) IS NOT NULL, false)) AS sample_value
FROM staged_utility_tariffs
UNION ALL
SELECT 'utility_tariffs.is_peak_pricing' AS column_name, COUNT(*) AS "rows", COUNT(*) FILTER (WHERE is_peak_pricing IS NULL) AS raw_nulls,
  COUNT(*) FILTER (WHERE is_peak_pricing IS NOT NULL AND lower(is_peak_pricing) NOT IN ('true', 'false')) AS lost_values,
  MIN(is_peak_pricing) FILTER (WHERE is_peak_pricing IS NOT NULL AND lower(is_peak_pricing) NOT IN ('true', 'false')) AS sample_value
FROM staged_utility_tariffs
UNION ALL
SELECT 'invoices.amount_due' AS column_name, COUNT(*) AS "rows", COUNT(*) FILTER (WHERE amount_due IS NULL) AS raw_nulls,
  COUNT(*) FILTER (WHERE amount_due IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(amount_due, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)') AND TRY_CAST(regexp_replace(amount_due, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) IS NOT NULL, false)) AS lost_values,
  MIN(amount_due) FILTER (WHERE amount_due IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(amount_due, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)') AND TRY_CAST(regexp_replace(amount_due, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) IS NOT NULL, false)) AS sample_value
FROM staged_invoices
UNION ALL
SELECT 'telemetry_readings.metric_value' AS column_name, COUNT(*) AS "rows", COUNT(*) FILTER (WHERE metric_value IS NULL) AS raw_nulls,
  COUNT(*) FILTER (WHERE metric_value IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(metric_value, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)') AND TRY_CAST(regexp_replace(metric_value, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) IS NOT NULL, false)) AS lost_values,
  MIN(metric_value) FILTER (WHERE metric_value IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(metric_value, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)') AND TRY_CAST(regexp_replace(metric_value, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) IS NOT NULL, false)) AS sample_value
FROM staged_telemetry_readings
