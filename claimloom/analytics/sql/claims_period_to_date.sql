-- uses: calendar_claims, calendar_days
SELECT
    *,
    sum(paid_day) OVER (PARTITION BY line_of_business, date_trunc('month', date_day) ORDER BY date_day)
        ::DECIMAL(22, 2) AS paid_mtd,
    sum(paid_day) OVER (PARTITION BY line_of_business, date_trunc('quarter', date_day) ORDER BY date_day)
        ::DECIMAL(22, 2) AS paid_qtd,
    sum(paid_day) OVER (PARTITION BY line_of_business, year(date_day) ORDER BY date_day)
        ::DECIMAL(22, 2) AS paid_ytd
FROM (
    SELECT
        line_of_business, date_day, count(claim_id) AS claims,
        coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS paid_day
    FROM (
        SELECT line_of_business, unnest((SELECT list(date_day) FROM calendar_days)) AS date_day
        FROM (SELECT DISTINCT line_of_business FROM calendar_claims)
    )
    LEFT JOIN (SELECT *, service_date AS date_day FROM calendar_claims) USING (line_of_business, date_day)
    GROUP BY ALL
)
