-- uses: requests_with_lines
SELECT
    line AS line_of_business,
    urgency,
    decided,
    ((20 * list_sum(days) + sign(list_sum(days)) * decided) // (2 * decided) * 0.1)::DECIMAL(18, 1) AS avg_days,
    days[(decided + 1) // 2] AS median_days,
    days[(9 * decided + 9) // 10] AS p90_days,
    days[decided] AS max_days
FROM (
    SELECT
        line, coalesce(urgency, 'Unknown') AS urgency, count(*) AS decided,
        list(days_if_decided ORDER BY days_if_decided) AS days
    FROM requests_with_lines
    WHERE days_if_decided IS NOT NULL
    GROUP BY ALL
)
