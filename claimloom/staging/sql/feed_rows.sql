-- Every raw row of every feed with its key if it is staged, or else the reason for rejecting it.
-- uses: typed_claims, typed_patients, typed_coverage, typed_requests
SELECT
    feed, raw_data, source_file, loaded_at, event_date,
    CASE WHEN member_id IS NOT NULL THEN id END AS staged_key,
    CASE
        WHEN id IS NULL AND member_id IS NULL AND id_name <> 'member_id'
            THEN 'null ' || id_name || ' and member_id'
        WHEN member_id IS NULL THEN 'null member_id'
        WHEN id IS NULL THEN 'null ' || id_name
    END AS rejection_reason
FROM (
    SELECT 'claims', 'claim_id', claim_id, member_id, service_date, unstaged.raw_data, source_file, loaded_at
    FROM typed_claims
    UNION ALL
    SELECT 'patients', 'member_id', member_id, member_id, enrollment_date, unstaged.raw_data, source_file, loaded_at
    FROM typed_patients
    UNION ALL
    SELECT 'coverage', 'member_id', member_id, member_id, coverage_start, raw_data, source_file, loaded_at
    FROM typed_coverage
    UNION ALL
    SELECT 'prior_auth', 'pa_id', pa_id, member_id, submitted_date, raw_data, source_file, loaded_at
    FROM typed_requests
) AS delivered (feed, id_name, id, member_id, event_date, raw_data, source_file, loaded_at)
