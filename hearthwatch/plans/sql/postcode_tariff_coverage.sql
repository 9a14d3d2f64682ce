SELECT postal_code, COUNT(DISTINCT property_id) AS properties FROM clean_home_properties p
WHERE postal_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_utility_tariffs t WHERE t.postal_code = p.postal_code)
GROUP BY postal_code ORDER BY properties DESC, postal_code ASC
