-- uses: typed_claims
SELECT claim_id, dx_position, texts[1] AS diagnosis_code, texts[2] AS diagnosis_display, source_file, loaded_at
FROM (
    SELECT *, [
        CASE WHEN v NOT IN ('', 'null', 'NULL') THEN v END
        FOR v IN json_extract_string(items[dx_position + 1], ['$.code', '$.display'])
    ] AS texts
    FROM (
        SELECT *, unnest(CASE WHEN len(items) > 0 THEN range(len(items)) ELSE [NULL] END)::INTEGER AS dx_position
        FROM (SELECT *, json_extract(unstaged.doc, '$.diagnosis[*]') AS items FROM typed_claims)
    )
)
