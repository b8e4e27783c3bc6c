-- uses: feed_names, feed_documents
SELECT
    feed,
    last_loaded_at,
    ((micros + sign(micros) * 18000000) // 36000000 * 0.01)::DECIMAL(18, 2) AS age_hours,
    CASE
        WHEN micros IS NULL OR micros > 24 * 3600000000 THEN 'error'
        WHEN micros > 12 * 3600000000 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM (
    SELECT
        feed,
        max(loaded_at) AS last_loaded_at,
        epoch_us(TIMESTAMP '2026-01-16 09:00:00') - epoch_us(last_loaded_at) AS micros
    FROM feed_names LEFT JOIN feed_documents USING (feed)
    GROUP BY feed
)
