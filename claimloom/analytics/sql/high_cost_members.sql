-- uses: calendar_claims
SELECT
    service_year,
    row_number() OVER by_cost AS cost_rank,
    member_id,
    claims,
    total_paid,
    ((20000 * sum(cents) OVER by_cost + sum(cents) OVER whole_year) // (2 * sum(cents) OVER whole_year)
        * 0.01)::DECIMAL(18, 2) AS cumulative_share_pct
FROM (
    SELECT
        year(service_date)::INTEGER AS service_year,
        member_id,
        count(*) AS claims,
        sum(paid_amount)::DECIMAL(22, 2) AS total_paid,
        (sum(paid_amount) * 100)::HUGEINT AS cents
    FROM calendar_claims
    WHERE status = 'active'
    GROUP BY ALL
)
WHERE total_paid > 0
WINDOW whole_year AS (PARTITION BY service_year),
    by_cost AS (PARTITION BY service_year ORDER BY total_paid DESC, member_id)
QUALIFY cost_rank <= (count(*) OVER whole_year + 99) // 100
