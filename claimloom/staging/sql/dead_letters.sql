-- uses: feed_rows
SELECT feed, raw_data, source_file, rejection_reason, TIMESTAMP '2026-01-16 09:00:00' AS rejected_at
FROM feed_rows
WHERE rejection_reason IS NOT NULL
