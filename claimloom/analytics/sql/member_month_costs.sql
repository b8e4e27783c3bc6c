-- uses: calendar_days, coverage_periods, merge_claims
WITH enrolled AS (
    SELECT DISTINCT ON (member_id, date_day)
        member_id, date_day AS month_start, coalesce(line_of_business, 'Unknown') AS line_of_business
    FROM coverage_periods JOIN calendar_days ON date_day BETWEEN coverage_start AND coverage_end
    WHERE status = 'active' AND day(date_day) = 1
    ORDER BY coverage_start DESC
)
SELECT
    month_start,
    line_of_business,
    count(DISTINCT member_id) AS members,
    count(claim_id) AS claims,
    coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS total_paid,
    (((200 * total_paid)::HUGEINT + sign(total_paid) * members) // (2 * members) * 0.01)::DECIMAL(18, 2)
        AS paid_per_member
FROM enrolled
LEFT JOIN (
    SELECT *, date_trunc('month', service_date)::DATE AS month_start FROM merge_claims WHERE status = 'active'
) USING (member_id, month_start)
GROUP BY month_start, line_of_business
