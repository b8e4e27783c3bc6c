-- Staged rows always have their keys, so only two of the checked columns can be null.
-- uses: stg_claims, stg_coverage
SELECT 'stg_claims' AS table_name, 'billed_amount' AS column_name, claim_id AS record_key, source_file, loaded_at
FROM stg_claims
WHERE billed_amount IS NULL
UNION ALL
SELECT 'stg_coverage', 'coverage_start', member_id, source_file, loaded_at
FROM stg_coverage
WHERE coverage_start IS NULL
