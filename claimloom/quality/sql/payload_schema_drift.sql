-- uses: feed_documents
WITH top_level AS (
    SELECT feed, loaded_at, row_no, entry.key AS path, entry.type, entry.value
    FROM (SELECT *, row_number() OVER () AS row_no FROM feed_documents WHERE json_type(doc) = 'OBJECT')
    JOIN LATERAL json_each(doc) AS entry ON true
), paths AS (
    SELECT feed, loaded_at, row_no, path, type FROM top_level
    UNION ALL
    SELECT feed, loaded_at, row_no, parent.path || '.' || child.key, child.type
    FROM (SELECT * FROM top_level WHERE type = 'OBJECT') AS parent
    JOIN LATERAL json_each(parent.value) AS child ON true
)
SELECT
    feed,
    path,
    CASE
        WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
        WHEN type = 'VARCHAR' THEN 'string'
        ELSE 'number'
    END AS json_type,
    count(DISTINCT row_no) AS documents,
    min(loaded_at) AS first_seen,
    max(loaded_at) AS last_seen
FROM paths
GROUP BY ALL
