-- The distinct diagnosis and procedure codes of each claim, over all its staged rows.
-- uses: typed_claims
SELECT DISTINCT claim_id, kind, code
FROM (
    SELECT *, 'diagnosis' AS kind, unnest(json_extract_string(unstaged.doc, '$.diagnosis[*].code')) AS code
    FROM typed_claims
    UNION ALL
    SELECT *, 'procedure', unnest(json_extract_string(unstaged.doc, '$.procedure[*].code'))
    FROM typed_claims
)
WHERE claim_id IS NOT NULL AND member_id IS NOT NULL AND code NOT IN ('', 'null', 'NULL')
