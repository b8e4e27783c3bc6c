-- uses: loadable_lines
SELECT
    feed, source_file, loaded_at,
    CASE WHEN key_text NOT IN ('', 'null', 'NULL') THEN key_text END AS record_key,
    raw_data
FROM (
    SELECT *, json_extract_string(
        try_cast(raw_data AS JSON),
        CASE feed WHEN 'claims' THEN '$.claim_id' WHEN 'prior_auth' THEN '$.pa_id' ELSE '$.member_id' END
    ) AS key_text
    FROM loadable_lines
)
