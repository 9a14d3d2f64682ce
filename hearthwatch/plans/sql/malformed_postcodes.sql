SELECT property_id, postal_code,
  CASE WHEN postal_code IS NULL THEN 'missing'
    WHEN length(postal_code) >= 3 AND regexp_full_match(left(postal_code, length(postal_code) - 3) || ' ' || right(postal_code, 3),
      '[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}') THEN 'unspaced'
    ELSE 'malformed' END AS reason
FROM clean_home_properties
WHERE postal_code IS NULL OR NOT regexp_full_match(postal_code, '[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}')
