-- Every raw authorization row typed, rejects included.
-- uses: feed_documents
SELECT
    texts[1] AS pa_id,
    texts[2] AS member_id,
    texts[3] AS requesting_npi,
    texts[4] AS procedure_code,
    texts[5] AS diagnosis_code,
    try_cast(regexp_extract(texts[6], '^\d{4}-\d\d-\d\d$') AS DATE) AS submitted_date,
    try_cast(regexp_extract(texts[7], '^\d{4}-\d\d-\d\d$') AS DATE) AS decision_date,
    try_cast(
        regexp_extract(texts[8], '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(5, 0)
    )::INTEGER AS decision_days,
    texts[9] AS status,
    texts[10] AS denial_reason,
    texts[11] AS appeal_outcome,
    texts[12] AS urgency,
    source_file,
    loaded_at,
    raw_data
FROM (
    SELECT *, [CASE WHEN v NOT IN ('', 'null', 'NULL') THEN v END FOR v IN json_extract_string(doc, [
        '$.pa_id', '$.member_id', '$.requesting_npi', '$.procedure.code', '$.diagnosis_code',
        '$.submitted_date', '$.decision_date', '$.decision_days', '$.status', '$.denial_reason',
        '$.appeal_outcome', '$.urgency'
    ])] AS texts
    FROM feed_documents
    WHERE feed = 'prior_auth'
)
