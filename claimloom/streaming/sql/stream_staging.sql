-- uses: stg_claims
SELECT DISTINCT * EXCLUDE (source_file, loaded_at) FROM stg_claims
