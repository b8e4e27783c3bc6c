-- uses: feed_rows
SELECT
    feed,
    source_file,
    count(*) AS row_count,
    count(rejection_reason) AS rejected,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM feed_rows
GROUP BY ALL
