-- uses: feed_rows, feed_names
SELECT
    'stg_' || feed AS table_name,
    count(staged_key) AS row_count,
    count(DISTINCT staged_key) AS distinct_keys,
    min(event_date) AS first_date,
    max(event_date) AS last_date,
    max(loaded_at) AS last_loaded_at
FROM feed_names
LEFT JOIN (SELECT * FROM feed_rows WHERE staged_key IS NOT NULL) USING (feed)
GROUP BY feed
