-- Every raw coverage row typed, rejects included.
-- uses: feed_documents
SELECT
    texts[1] AS member_id,
    texts[2] AS subscriber_id,
    texts[3] AS plan_id,
    texts[4] AS plan_name,
    texts[5] AS plan_type,
    texts[6] AS group_id,
    try_cast(regexp_extract(texts[7], '^\d{4}-\d\d-\d\d$') AS DATE) AS coverage_start,
    try_cast(regexp_extract(texts[8], '^\d{4}-\d\d-\d\d$') AS DATE) AS coverage_end,
    texts[9] AS payor,
    texts[10] AS line_of_business,
    texts[11] AS status,
    source_file,
    loaded_at,
    raw_data
FROM (
    SELECT *, [CASE WHEN v NOT IN ('', 'null', 'NULL') THEN v END FOR v IN json_extract_string(doc, [
        '$.member_id', '$.subscriber_id', '$.plan.plan_id', '$.plan.plan_name', '$.plan.plan_type',
        '$.plan.group_id', '$.period.start', '$.period.end', '$.payor', '$.line_of_business',
        '$.status'
    ])] AS texts
    FROM feed_documents
    WHERE feed = 'coverage'
)
