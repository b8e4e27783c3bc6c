-- Staged requests numbered from the latest delivery of each (age 1) backwards.
-- uses: stg_prior_auth
SELECT *, row_number() OVER (
    PARTITION BY pa_id
    ORDER BY loaded_at DESC, source_file DESC, member_id DESC, requesting_npi DESC,
        procedure_code DESC, diagnosis_code DESC, submitted_date DESC, decision_date DESC,
        decision_days DESC, status DESC, denial_reason DESC, appeal_outcome DESC, urgency DESC
) AS age
FROM stg_prior_auth
