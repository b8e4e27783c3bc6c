-- uses: known_roles, pa_metrics
SELECT
    role_name,
    row_number() OVER (PARTITION BY role_name ORDER BY total_requests DESC, line_of_business)::INTEGER AS row_no,
    pa_metrics.* EXCLUDE (
        appealed_count, appeals_overturned, urgent_count, emergent_count, routine_count,
        latest_submitted_date, mart_refreshed_at
    )
FROM known_roles JOIN pa_metrics ON is_privileged OR list_contains(granted, line_of_business)
