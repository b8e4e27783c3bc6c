-- uses: current_providers
WITH registry AS (
    SELECT DISTINCT ON (texts[1]) texts[1] AS provider_npi, texts
    FROM (
        SELECT *, [CASE WHEN v NOT IN ('', 'null', 'NULL') THEN v END FOR v IN list_concat(
            json_extract_string(doc, ['$.npi', '$.name', '$.address.state', '$.address.postalCode']),
            [json_extract_string(t, '$.desc') FOR t IN json_extract(doc, '$.taxonomies[*]')
                IF json_extract_string(t, '$.primary') = 'true']
        )] AS texts
        FROM (SELECT *, try_cast(raw_data AS JSON) AS doc FROM raw_providers)
    )
    WHERE texts[1] IS NOT NULL
    ORDER BY loaded_at DESC, source_file DESC, raw_data DESC
)
SELECT
    provider_npi,
    coalesce(texts[2], seen.provider_name) AS provider_name,
    coalesce(texts[5], seen.provider_specialty) AS provider_specialty,
    texts[3] AS provider_state,
    texts[4] AS provider_zip,
    seen.provider_npi IS NOT NULL AS on_claims,
    registry.provider_npi IS NOT NULL AS in_registry
FROM current_providers AS seen FULL JOIN registry USING (provider_npi)
