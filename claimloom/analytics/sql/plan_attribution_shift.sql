-- uses: fct_claims_as_of, merge_patients
SELECT
    coalesce(member_plan_type, 'Unknown') AS plan_at_service,
    coalesce(plan_type, 'Unknown') AS current_plan,
    count(*) AS claims,
    count(DISTINCT member_id) AS members,
    coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS total_paid
FROM fct_claims_as_of JOIN merge_patients USING (member_id)
WHERE service_date IS NOT NULL
GROUP BY ALL
