-- uses: dq_not_null, dq_unique, dq_accepted_values, dq_overpaid_claims
SELECT table_name, check_name, suite.column_name, count(failed) AS failures, failures = 0 AS passed
FROM (
    SELECT table_name, check_name, unnest(checked) AS column_name
    FROM (VALUES
        ('stg_claims', 'not_null', ['claim_id', 'member_id', 'billed_amount']),
        ('stg_claims', 'unique', ['claim_id']),
        ('stg_claims', 'accepted_values', ['status']),
        ('stg_claims', 'not_above_billed', ['paid_amount']),
        ('stg_patients', 'not_null', ['member_id']),
        ('stg_patients', 'unique', ['member_id']),
        ('stg_patients', 'accepted_values', ['gender']),
        ('stg_coverage', 'not_null', ['member_id', 'coverage_start']),
        ('stg_prior_auth', 'not_null', ['pa_id', 'member_id']),
        ('stg_prior_auth', 'unique', ['pa_id']),
        ('stg_prior_auth', 'accepted_values', ['status'])
    ) AS declared (table_name, check_name, checked)
) AS suite
LEFT JOIN (
    SELECT table_name AS failed, 'not_null' AS kind, column_name AS only_column FROM dq_not_null
    UNION ALL SELECT table_name, 'unique', NULL FROM dq_unique
    UNION ALL SELECT table_name, 'accepted_values', NULL FROM dq_accepted_values
    UNION ALL SELECT 'stg_claims', 'not_above_billed', NULL FROM dq_overpaid_claims
) ON failed = table_name AND kind = check_name AND coalesce(only_column = column_name, true)
GROUP BY table_name, check_name, suite.column_name
