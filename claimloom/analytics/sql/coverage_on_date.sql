-- uses: merge_claims, coverage_periods
SELECT DISTINCT ON (claim_id)
    claim_id, claim.member_id, service_date, coverage_start IS NOT NULL AS covered,
    plan_id, plan_type, coverage_start, coverage_end, held.status AS coverage_status
FROM merge_claims AS claim
LEFT JOIN coverage_periods AS held
    ON held.member_id = claim.member_id AND service_date BETWEEN coverage_start AND coverage_end
ORDER BY coverage_start DESC
