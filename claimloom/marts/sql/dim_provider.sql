-- uses: provider_sightings, current_providers
SELECT *, true AS is_current FROM current_providers
UNION ALL
SELECT *, false
FROM (SELECT * EXCLUDE (loaded_at) FROM provider_sightings EXCEPT SELECT * FROM current_providers)
