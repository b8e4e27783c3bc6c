-- The platform's summary, given raw tables to which the loadable lines have been added.
-- uses: merge_patients, member_versions, merge_claims, merge_prior_auth
SELECT
    coalesce(line_of_business, 'Unknown') AS line_of_business,
    count(versions) AS members,
    coalesce(sum(versions), 0)::BIGINT AS member_versions,
    coalesce(sum(claims), 0)::BIGINT AS claims,
    coalesce(sum(paid), 0)::DECIMAL(22, 2) AS total_paid,
    coalesce(sum(requests), 0)::BIGINT AS requests,
    coalesce(sum(approved), 0)::BIGINT AS approved
FROM merge_patients
JOIN (SELECT member_id, count(*) AS versions FROM member_versions GROUP BY ALL) USING (member_id)
FULL JOIN (
    SELECT member_id, count(*) AS claims, sum(paid_amount) AS paid FROM merge_claims GROUP BY ALL
) USING (member_id)
FULL JOIN (
    SELECT member_id, count(*) AS requests, count(*) FILTER (status = 'approved') AS approved
    FROM merge_prior_auth
    GROUP BY ALL
) USING (member_id)
GROUP BY ALL
