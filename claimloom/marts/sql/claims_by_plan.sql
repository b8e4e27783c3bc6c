-- uses: fct_claims
SELECT
    row_number() OVER (ORDER BY count(*) DESC, member_plan_type)::INTEGER AS row_no,
    member_plan_type,
    count(*) AS total_claims,
    sum(billed_amount)::DECIMAL(22, 2) AS total_billed,
    sum(paid_amount)::DECIMAL(22, 2) AS total_paid,
    ((sum(points) + 5 * sign(sum(points)) * count(points)) // nullif(10 * count(points), 0) * 0.1)::DECIMAL(18, 1)
        AS avg_payment_rate_pct
FROM (SELECT *, (payment_rate_pct::DECIMAL(30, 2) * 100)::HUGEINT AS points FROM fct_claims)
GROUP BY member_plan_type
HAVING member_plan_type IS NOT NULL
