-- The provider as each raw claim describes it.
-- uses: typed_claims
SELECT provider_npi, unstaged.provider_name, unstaged.provider_specialty, loaded_at
FROM typed_claims
WHERE provider_npi IS NOT NULL
