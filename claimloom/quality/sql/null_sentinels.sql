-- uses: feed_documents, typed_claims, typed_patients, typed_coverage, typed_requests
WITH declared (feed, paths) AS (VALUES
    ('claims', MAP {
        'claim_id': 'claim_id', 'member_id': 'member_id', 'service_date': 'service_date',
        'status': 'status', 'claim_type': 'type', 'place_of_service': 'place_of_service',
        'primary_dx_code': 'diagnosis[0].code', 'provider_npi': 'provider.npi',
        'billed_amount': 'financials.billed_amount', 'allowed_amount': 'financials.allowed_amount',
        'paid_amount': 'financials.paid_amount', 'member_liability': 'financials.member_liability',
        'requires_prior_auth': 'requires_prior_auth'
    }),
    ('patients', MAP {
        'member_id': 'member_id', 'dob': 'birthDate', 'gender': 'gender',
        'state': 'address[0].state', 'zip_code': 'address[0].postalCode',
        'plan_type': 'enrollment.plan_type', 'enrollment_date': 'enrollment.enrollment_date',
        'pcp_npi': 'enrollment.pcp_npi', 'line_of_business': 'enrollment.line_of_business'
    }),
    ('coverage', MAP {
        'member_id': 'member_id', 'subscriber_id': 'subscriber_id', 'plan_id': 'plan.plan_id',
        'plan_name': 'plan.plan_name', 'plan_type': 'plan.plan_type', 'group_id': 'plan.group_id',
        'coverage_start': 'period.start', 'coverage_end': 'period.end', 'payor': 'payor',
        'line_of_business': 'line_of_business', 'status': 'status'
    }),
    ('prior_auth', MAP {
        'pa_id': 'pa_id', 'member_id': 'member_id', 'requesting_npi': 'requesting_npi',
        'procedure_code': 'procedure.code', 'diagnosis_code': 'diagnosis_code',
        'submitted_date': 'submitted_date', 'decision_date': 'decision_date',
        'decision_days': 'decision_days', 'status': 'status', 'denial_reason': 'denial_reason',
        'appeal_outcome': 'appeal_outcome', 'urgency': 'urgency'
    })
), sent AS (
    SELECT
        feed,
        field_name,
        count(loaded_at) AS raw_rows,
        count(json_extract_string(doc, '$.' || path)) AS present,
        count(*) FILTER (json_extract_string(doc, '$.' || path) IN ('', 'null', 'NULL')) AS null_token
    FROM (SELECT feed, unnest(map_keys(paths)) AS field_name, unnest(map_values(paths)) AS path FROM declared)
    LEFT JOIN feed_documents USING (feed)
    GROUP BY ALL
), typed AS (
    UNPIVOT (
        SELECT 'claims' AS feed, count(COLUMNS(*)) FROM typed_claims
        UNION ALL BY NAME SELECT 'patients' AS feed, count(COLUMNS(*)) FROM typed_patients
        UNION ALL BY NAME SELECT 'coverage' AS feed, count(COLUMNS(*)) FROM typed_coverage
        UNION ALL BY NAME SELECT 'prior_auth' AS feed, count(COLUMNS(*)) FROM typed_requests
    ) ON COLUMNS(* EXCLUDE (feed)) INTO NAME field_name VALUE filled
)
SELECT feed, field_name, raw_rows - present AS absent, null_token, present - null_token - filled AS bad_value, filled
FROM sent JOIN typed USING (feed, field_name)
