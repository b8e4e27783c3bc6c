-- uses: merge_claims, merge_patients, merge_coverage, merge_prior_auth
WITH found (feed, merged, bad) AS (
    SELECT 'claims', count(*), count(*) FILTER (
        billed_amount IS NULL OR paid_amount > billed_amount
        OR status NOT IN ('active', 'cancelled', 'entered-in-error')
    )
    FROM merge_claims
    UNION ALL
    SELECT 'patients', count(*), count(*) FILTER (gender NOT IN ('male', 'female', 'other', 'unknown'))
    FROM merge_patients
    UNION ALL
    SELECT 'coverage', count(*), count(*) FILTER (coverage_start IS NULL)
    FROM merge_coverage
    UNION ALL
    SELECT 'prior_auth', count(*), count(*) FILTER (status NOT IN ('approved', 'denied', 'pending', 'appealed'))
    FROM merge_prior_auth
)
SELECT
    1 AS attempt, feed, merged AS candidate_rows, bad AS violating_rows,
    sum(bad) OVER () = 0 AS released, if(released, merged, 0) AS visible_rows
FROM found
UNION ALL
SELECT 2, feed, merged - bad, 0, true, merged - bad FROM found
