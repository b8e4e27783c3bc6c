-- Staged patient rows numbered from the latest delivery of each member (age 1) backwards.
-- uses: stg_patients
SELECT *, row_number() OVER (
    PARTITION BY member_id
    ORDER BY loaded_at DESC, source_file DESC, dob DESC, gender DESC, state DESC, zip_code DESC,
        plan_type DESC, enrollment_date DESC, pcp_npi DESC, line_of_business DESC
) AS age
FROM stg_patients
