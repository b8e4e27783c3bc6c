-- uses: typed_claims, claim_deliveries, patient_deliveries, stg_coverage, stg_prior_auth
WITH delivered AS (
    SELECT
        'claims' AS feed, claim_id AS id, loaded_at, age, provider_npi, paid_amount,
        billed_amount IS NULL OR paid_amount > billed_amount
            OR status NOT IN ('active', 'cancelled', 'entered-in-error') AS is_bad
    FROM claim_deliveries
    UNION ALL BY NAME
    SELECT 'rejects' AS feed, loaded_at, provider_npi FROM typed_claims WHERE claim_id IS NULL OR member_id IS NULL
    UNION ALL BY NAME
    SELECT
        'patients' AS feed, member_id AS id, loaded_at, age,
        [plan_type, state, zip_code, pcp_npi, line_of_business] AS tracked,
        gender NOT IN ('male', 'female', 'other', 'unknown') AS is_bad
    FROM patient_deliveries
    UNION ALL BY NAME
    SELECT 'coverage' AS feed, loaded_at, coverage_start IS NULL AS is_bad FROM stg_coverage
    UNION ALL BY NAME
    SELECT 'requests' AS feed, pa_id AS id, loaded_at, status NOT IN ('approved', 'denied', 'pending', 'appealed') AS is_bad
    FROM stg_prior_auth
), clean AS (
    SELECT *, unnest(CASE WHEN loaded_at < '2025-07-01' THEN [false, true] ELSE [true] END) AS sees_all
    FROM delivered
    WHERE is_bad IS NOT TRUE
), ranked AS (
    SELECT
        *,
        age = min(age) OVER (PARTITION BY sees_all, feed, id) AS is_latest,
        age = min(age) OVER (PARTITION BY sees_all, feed, id, loaded_at) AS ends_load
    FROM clean
), compared AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY sees_all, feed, id, ends_load ORDER BY loaded_at) AS differs
    FROM ranked
), runs AS (
    SELECT unnest([1, 2, 3]) AS run_no, unnest([earlier, later, later]) AS violating_rows, unnest([false, later = 0, true]) AS sees_all
    FROM (
        SELECT count(*) FILTER (loaded_at < '2025-07-01') AS earlier, count(*) - earlier AS later
        FROM delivered
        WHERE is_bad
    )
)
SELECT
    run_no,
    CASE WHEN run_no = 2 AND violating_rows > 0 THEN 'FAILED' ELSE 'SUCCESS' END AS status,
    violating_rows,
    count(*) FILTER (feed = 'patients' AND ends_load AND differs) AS member_versions,
    count(DISTINCT provider_npi) AS providers,
    count(*) FILTER (feed = 'claims' AND is_latest) AS claims,
    coalesce(sum(paid_amount) FILTER (is_latest), 0)::DECIMAL(22, 2) AS total_paid,
    count(DISTINCT id) FILTER (feed = 'requests') AS requests
FROM runs
LEFT JOIN compared USING (sees_all)
GROUP BY run_no, violating_rows
