-- Merged requests with their member's line of business.
-- uses: merge_prior_auth, merge_patients
SELECT
    request.*,
    coalesce(line_of_business, 'Unknown') AS line,
    CASE WHEN status IN ('approved', 'denied', 'appealed') THEN decision_days END AS days_if_decided
FROM merge_prior_auth AS request LEFT JOIN merge_patients USING (member_id)
