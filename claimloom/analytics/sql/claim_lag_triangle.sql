-- uses: calendar_claims
SELECT
    * EXCLUDE (whole_cents),
    (((2000000 * cumulative_paid)::HUGEINT + sign(cumulative_paid) * abs(whole_cents))
        // nullif(2 * whole_cents, 0) * 0.01)::DECIMAL(18, 2) AS completion_pct
FROM (
    SELECT
        *,
        sum(total_paid) OVER (PARTITION BY service_month ORDER BY lag_months)::DECIMAL(22, 2) AS cumulative_paid,
        (sum(total_paid) OVER (PARTITION BY service_month) * 100)::HUGEINT AS whole_cents
    FROM (
        SELECT
            date_trunc('month', service_date)::DATE AS service_month,
            greatest(date_diff('month', service_date, loaded_at::DATE), 0)::INTEGER AS lag_months,
            count(*) AS claims,
            coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS total_paid
        FROM calendar_claims
        WHERE status = 'active'
        GROUP BY ALL
    )
)
