-- uses: stg_claims, stg_patients, stg_prior_auth
SELECT *, count(*) AS occurrences
FROM (
    SELECT 'stg_claims' AS table_name, 'status' AS column_name, status AS bad_value
    FROM stg_claims
    WHERE status NOT IN ('active', 'cancelled', 'entered-in-error')
    UNION ALL
    SELECT 'stg_patients', 'gender', gender
    FROM stg_patients
    WHERE gender NOT IN ('male', 'female', 'other', 'unknown')
    UNION ALL
    SELECT 'stg_prior_auth', 'status', status
    FROM stg_prior_auth
    WHERE status NOT IN ('approved', 'denied', 'pending', 'appealed')
)
GROUP BY ALL
