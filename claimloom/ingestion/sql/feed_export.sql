-- uses: merge_claims, merge_patients, merge_prior_auth
WITH members AS (
    SELECT *, nullif(regexp_extract(plan_type, '[^\p{Z}\t-\r\x{85}]+'), '') AS first_word FROM merge_patients
)
SELECT
    'claims' AS feed, claim_id AS record_key, service_date AS start_date, NULL::DATE AS end_date,
    NULL::VARCHAR AS line_of_business, (allowed_amount - paid_amount)::DECIMAL(13, 2) AS member_liability
FROM merge_claims
UNION ALL
SELECT 'patients', member_id, enrollment_date, NULL, first_word, NULL
FROM members
UNION ALL
SELECT 'coverage', member_id, enrollment_date, enrollment_date + 365, first_word, NULL
FROM members
UNION ALL
SELECT 'prior_auth', pa_id, submitted_date, decision_date, NULL, NULL
FROM merge_prior_auth
