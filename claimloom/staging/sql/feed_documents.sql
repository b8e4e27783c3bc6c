-- Every raw row of the four feeds, with its payload as JSON unless that is malformed.
SELECT
    * EXCLUDE (parsed, key_lists),
    CASE WHEN [keys FOR keys IN key_lists IF list_unique(keys) < len(keys)] = [] THEN parsed END AS doc
FROM (
    SELECT
        *,
        try_cast(raw_data AS JSON) AS parsed,
        list_append(json_keys(parsed, '$..*'), json_keys(parsed)) AS key_lists
    FROM (
        SELECT 'claims' AS feed, * FROM raw_claims
        UNION ALL SELECT 'patients', * FROM raw_patients
        UNION ALL SELECT 'coverage', * FROM raw_coverage
        UNION ALL SELECT 'prior_auth', * FROM raw_prior_auth
    )
)
