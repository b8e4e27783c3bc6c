-- uses: feed_names, landed_files
WITH loads AS (
    SELECT feed, good_lines, unnest([if(landed_at < '2026-01-19', 1, 2), if(feed = 'claims', 4, NULL)]) AS run_no
    FROM landed_files
    WHERE NOT is_broken
)
SELECT
    run_no,
    feed,
    count(*) FILTER (good_lines > 0) AS files_loaded,
    coalesce(sum(good_lines), 0)::BIGINT AS rows_loaded,
    sum(rows_loaded) OVER (PARTITION BY feed ORDER BY run_no)::BIGINT AS table_rows
FROM (SELECT feed, unnest([1, 2, 3, 4]) AS run_no FROM feed_names)
LEFT JOIN loads USING (feed, run_no)
GROUP BY run_no, feed
