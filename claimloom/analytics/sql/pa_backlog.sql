-- uses: requests_with_lines, calendar_days
WITH plausible AS (
    SELECT line, submitted_date, coalesce(decision_date, 'infinity') AS closed_on, count(*) AS requests
    FROM requests_with_lines
    WHERE submitted_date <= closed_on
    GROUP BY ALL
)
SELECT
    line AS line_of_business,
    date_day,
    sum(if(submitted_date = date_day, requests, 0))::BIGINT AS submitted,
    sum(if(closed_on = date_day, requests, 0))::BIGINT AS decided,
    sum(if(submitted_date <= date_day AND date_day < closed_on, requests, 0))::BIGINT AS open_requests
FROM (SELECT *, unnest((SELECT list(date_day) FROM calendar_days)) AS date_day FROM plausible)
GROUP BY ALL
