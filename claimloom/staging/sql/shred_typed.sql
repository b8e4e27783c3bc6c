-- uses: feed_documents
SELECT
    texts[1] AS resource_id,
    texts[2] AS claim_id,
    texts[3] AS procedure_code,
    texts[4] AS second_dx_code,
    try_cast(numbers[5] AS DECIMAL(5, 0))::INTEGER AS first_dx_sequence,
    try_cast(regexp_extract(texts[6], '^\d{4}-\d\d-\d\d$') AS DATE) AS service_date,
    try_cast(numbers[7] AS DECIMAL(12, 2)) AS billed_amount,
    texts[8] AS currency,
    try_cast(numbers[9] AS DECIMAL(5, 0))::INTEGER AS tier,
    try_cast(
        regexp_extract(texts[10], '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$') AS TIMESTAMP
    ) AS last_updated,
    source_file
FROM (
    SELECT
        source_file,
        [CASE WHEN v NOT IN ('', 'null', 'NULL') THEN v END FOR v IN json_extract_string(doc, [
            '$.id', '$.claim_id', '$.procedure[0].code', '$.diagnosis[1].code',
            '$.diagnosis[0].sequence', '$.service_date', '$.financials.billed_amount',
            '$.financials.currency', '$.extension[0].valueInteger', '$.meta.lastUpdated'
        ])] AS texts,
        [regexp_extract(v, '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') FOR v IN texts] AS numbers
    FROM feed_documents
    WHERE feed = 'claims'
)
