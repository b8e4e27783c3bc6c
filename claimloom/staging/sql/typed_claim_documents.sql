-- The typed fields of every claim document.
-- uses: claim_documents
SELECT
    texts[1] AS claim_id,
    texts[2] AS member_id,
    try_cast(regexp_extract(texts[3], '^\d{4}-\d\d-\d\d$') AS DATE) AS service_date,
    texts[4] AS status,
    texts[5] AS claim_type,
    texts[6] AS place_of_service,
    texts[7] AS primary_dx_code,
    texts[8] AS provider_npi,
    amounts[1] AS billed_amount,
    amounts[2] AS allowed_amount,
    amounts[3] AS paid_amount,
    amounts[4] AS member_liability,
    CASE texts[9] WHEN 'true' THEN true WHEN 'false' THEN false END AS requires_prior_auth,
    source_file,
    loaded_at,
    {
        wrapper: wrapper, entry_no: entry_no, doc: doc, raw_data: raw_data,
        provider_name: texts[10], provider_specialty: texts[11],
        other_claim_id: texts[12], other_member_id: texts[13]
    } AS unstaged
FROM (
    SELECT
        *,
        [CASE WHEN v NOT IN ('', 'null', 'NULL') THEN v END FOR v IN json_extract_string(doc, [
            '$.claim_id', '$.member_id', '$.service_date', '$.status', '$.type',
            '$.place_of_service', '$.diagnosis[0].code', '$.provider.npi', '$.requires_prior_auth',
            '$.provider.name', '$.provider.specialty', '$.claimId', '$.memberId'
        ])] AS texts,
        [try_cast(regexp_extract(v, '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(12, 2))
            FOR v IN json_extract_string(json_extract(doc, '$.financials'), [
                '$.billed_amount', '$.allowed_amount', '$.paid_amount', '$.member_liability'
            ])] AS amounts
    FROM claim_documents
)
