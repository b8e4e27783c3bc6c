-- Every raw claim payload, and every document wrapped in one as an array element or bundle entry.
-- uses: feed_documents
SELECT NULL AS wrapper, NULL AS entry_no, doc, raw_data, source_file, loaded_at
FROM feed_documents
WHERE feed = 'claims'
UNION ALL
SELECT wrapper, generate_subscripts(docs, 1)::INTEGER - 1, unnest(docs), raw_data, source_file, loaded_at
FROM (
    SELECT 'array' AS wrapper, json_extract(doc, '$[*]') AS docs, *
    FROM feed_documents
    WHERE feed = 'claims' AND json_type(doc) = 'ARRAY'
    UNION ALL
    SELECT 'bundle', [json_extract(e, '$.resource') FOR e IN json_extract(doc, '$.entry[*]')], *
    FROM feed_documents
    WHERE feed = 'claims' AND json_extract_string(doc, '$.resourceType') = 'Bundle'
)
