-- uses: feed_rows
SELECT
    'stg_' || feed AS table_name,
    staged_key AS key_value,
    count(*) AS occurrences,
    count(DISTINCT source_file) AS files
FROM feed_rows
WHERE feed <> 'coverage' AND staged_key IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
