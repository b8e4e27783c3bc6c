-- uses: merge_claims, member_versions
SELECT
    claim_id,
    claim.member_id,
    service_date,
    paid_amount,
    CASE
        WHEN valid_from <= service_date THEN 'in_force'
        WHEN valid_from > service_date THEN 'backdated'
        ELSE 'none'
    END AS match_kind,
    plan_type AS member_plan_type,
    line_of_business,
    state AS member_state,
    valid_from
FROM merge_claims AS claim
LEFT JOIN (
    SELECT *, lag(valid_to, 1, TIMESTAMP '-infinity') OVER (PARTITION BY member_id ORDER BY valid_from) AS applies_from
    FROM member_versions
) AS version
    ON version.member_id = claim.member_id
    AND applies_from <= service_date
    AND service_date < coalesce(valid_to, 'infinity')
