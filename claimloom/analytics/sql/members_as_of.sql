-- uses: calendar_days, member_versions
SELECT
    quarter_start,
    coalesce(line_of_business, 'Unknown') AS line_of_business,
    count(DISTINCT member_id) AS members_during,
    count(*) FILTER (coalesce(valid_to, 'infinity') >= quarter_start + INTERVAL 3 MONTH) AS members_at_end
FROM (SELECT DISTINCT date_trunc('quarter', date_day)::DATE AS quarter_start FROM calendar_days)
JOIN member_versions
    ON valid_from < quarter_start + INTERVAL 3 MONTH AND coalesce(valid_to, 'infinity') > quarter_start
GROUP BY ALL
