-- The raw rows that a load of the landed files adds.
-- uses: checked_lines, landed_files, feed_names
SELECT feed, line_text AS raw_data, TIMESTAMP '2026-01-23 02:00:00' AS loaded_at, file_name AS source_file
FROM checked_lines
JOIN landed_files USING (feed, file_name)
JOIN feed_names USING (feed)
WHERE NOT is_blank AND NOT is_broken
