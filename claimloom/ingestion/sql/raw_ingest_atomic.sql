-- uses: feed_names, landed_files
WITH feeds AS (
    SELECT
        feed,
        count(file_name) AS files,
        coalesce(sum(good_lines), 0)::BIGINT AS lines,
        coalesce(bool_or(is_broken), false) AS fails
    FROM feed_names LEFT JOIN landed_files USING (feed)
    GROUP BY feed
)
SELECT
    1 AS attempt,
    feed,
    CASE WHEN fails THEN 'FAILED' WHEN files = 0 THEN 'SKIPPED' ELSE 'SUCCESS' END AS status,
    if(fails, 0, lines) AS rows_loaded,
    rows_loaded AS visible_rows
FROM feeds
UNION ALL
SELECT 2, feed, if(fails, 'SUCCESS', 'SKIPPED'), if(fails, lines, 0), lines FROM feeds
