-- uses: claims_after_changes, merge_patients
SELECT
    plan_type AS member_plan_type,
    date_trunc('month', service_date)::DATE AS service_month,
    count(*) AS total_claims,
    coalesce(sum(billed_amount), 0)::DECIMAL(22, 2) AS total_billed,
    coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS total_paid
FROM claims_after_changes JOIN merge_patients USING (member_id)
WHERE plan_type IS NOT NULL
GROUP BY ALL
