-- uses: feed_rows, feed_names
WITH numbered AS (
    SELECT *, min(run) OVER (PARTITION BY feed, staged_key) AS first_run
    FROM (SELECT *, CASE WHEN loaded_at < '2025-07-01' THEN 1 ELSE 2 END AS run FROM feed_rows)
), per_feed AS (
    SELECT
        run_no,
        feed,
        count(*) FILTER (run = run_no) AS rows_read,
        count(DISTINCT staged_key) FILTER (first_run = run_no) AS inserted,
        count(DISTINCT staged_key) FILTER (run = run_no AND first_run < run_no) AS updated,
        count(rejection_reason) FILTER (run = run_no) AS rejected,
        count(DISTINCT staged_key) FILTER (run <= run_no) AS staged_total,
        count(rejection_reason) FILTER (run <= run_no) AS errors_total
    FROM (SELECT feed, unnest([1, 2]) AS run_no FROM feed_names)
    LEFT JOIN numbered USING (feed)
    GROUP BY ALL
)
SELECT * FROM per_feed
UNION ALL
SELECT run_no, 'all', sum(COLUMNS(* EXCLUDE (run_no, feed)))::BIGINT FROM per_feed GROUP BY run_no
