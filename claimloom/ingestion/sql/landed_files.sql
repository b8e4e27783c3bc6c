-- Every landed file with its content, and the lines that a load would take from it.
-- uses: checked_lines
SELECT
    feed,
    file_name,
    max(landed_at) AS landed_at,
    string_agg(line_text || chr(10), '' ORDER BY line_no) AS content,
    count(*) FILTER (NOT is_blank AND NOT is_malformed) AS good_lines,
    bool_or(is_malformed) AS is_broken
FROM checked_lines
GROUP BY ALL
