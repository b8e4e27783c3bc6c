-- uses: feed_names, feed_rows
SELECT
    feed,
    count(loaded_at) AS raw_rows,
    count(DISTINCT staged_key) AS staging_rows,
    count(rejection_reason) AS error_rows,
    count(staged_key) - staging_rows AS superseded_rows
FROM feed_names LEFT JOIN feed_rows USING (feed)
GROUP BY feed
