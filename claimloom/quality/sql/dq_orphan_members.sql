-- uses: merge_claims, merge_patients, merge_coverage, merge_prior_auth
SELECT
    member_id,
    coalesce(claims, 0) AS claims,
    coalesce(requests, 0) AS requests,
    merge_coverage.loaded_at IS NOT NULL AS has_coverage,
    coalesce(paid, 0)::DECIMAL(22, 2) AS total_paid
FROM (SELECT member_id, count(*) AS claims, sum(paid_amount) AS paid FROM merge_claims GROUP BY ALL)
FULL JOIN (SELECT member_id, count(*) AS requests FROM merge_prior_auth GROUP BY ALL) USING (member_id)
FULL JOIN merge_coverage USING (member_id)
WHERE member_id NOT IN (SELECT member_id FROM merge_patients)
