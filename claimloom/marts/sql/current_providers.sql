-- Each provider as last loaded.
-- uses: provider_sightings
SELECT DISTINCT ON (provider_npi) * EXCLUDE (loaded_at)
FROM provider_sightings
ORDER BY loaded_at DESC, provider_name DESC, provider_specialty DESC
