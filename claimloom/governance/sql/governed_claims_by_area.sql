-- uses: governed_view, merge_claims
SELECT
    role_name,
    zip_code,
    count(DISTINCT member_id) AS members,
    count(DISTINCT member_id) FILTER (dob IS NOT NULL) AS members_with_dob,
    count(claim_id) AS claims,
    coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS total_paid
FROM governed_view LEFT JOIN merge_claims USING (member_id)
WHERE valid_to IS NULL AND role_name IN ('engineer', 'community_analyst')
GROUP BY ALL
