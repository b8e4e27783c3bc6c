-- Every landed line with its feed, and whether it is blank or malformed.
SELECT
    * EXCLUDE (doc, key_lists),
    split_part(file_name, '-', 1) AS feed,
    trim(line_text, ' ' || chr(9)) = '' AS is_blank,
    NOT is_blank AND (doc IS NULL OR [keys FOR keys IN key_lists IF list_unique(keys) < len(keys)] <> [])
        AS is_malformed
FROM (
    SELECT
        *,
        try_cast(line_text AS JSON) AS doc,
        list_append(json_keys(doc, '$..*'), json_keys(doc)) AS key_lists
    FROM landing_lines
)
