-- Every raw patient row typed, rejects included.
-- uses: feed_documents
SELECT
    texts[1] AS member_id,
    try_cast(regexp_extract(texts[2], '^\d{4}-\d\d-\d\d$') AS DATE) AS dob,
    texts[3] AS gender,
    texts[4] AS state,
    texts[5] AS zip_code,
    texts[6] AS plan_type,
    try_cast(regexp_extract(texts[7], '^\d{4}-\d\d-\d\d$') AS DATE) AS enrollment_date,
    texts[8] AS pcp_npi,
    texts[9] AS line_of_business,
    source_file,
    loaded_at,
    {raw_data: raw_data, family_name: texts[10], given_name: texts[11], ssn: texts[12]} AS unstaged
FROM (
    SELECT *, [CASE WHEN v NOT IN ('', 'null', 'NULL') THEN v END FOR v IN json_extract_string(doc, [
        '$.member_id', '$.birthDate', '$.gender', '$.address[0].state', '$.address[0].postalCode',
        '$.enrollment.plan_type', '$.enrollment.enrollment_date', '$.enrollment.pcp_npi',
        '$.enrollment.line_of_business', '$.name[0].family', '$.name[0].given[0]', '$.ssn'
    ])] AS texts
    FROM feed_documents
    WHERE feed = 'patients'
)
