-- uses: claim_deliveries, merge_claims, merge_patients, typed_claims
WITH remaining AS (
    SELECT * EXCLUDE (age) REPLACE (min(loaded_at) OVER (PARTITION BY claim_id) AS loaded_at)
    FROM claim_deliveries
    WHERE source_file <> 'claims-20250914-backfill.json.gz'
    QUALIFY age = min(age) OVER (PARTITION BY claim_id)
), providers AS (
    SELECT DISTINCT ON (provider_npi) provider_npi, unstaged.provider_name
    FROM typed_claims
    WHERE source_file <> 'claims-20250914-backfill.json.gz'
    ORDER BY loaded_at DESC, unstaged.provider_name DESC, unstaged.provider_specialty DESC
), unchanged AS (
    SELECT * FROM merge_claims INTERSECT SELECT * FROM remaining
)
SELECT
    claim_id,
    CASE
        WHEN remaining.member_id IS NULL THEN 'removed'
        WHEN claim_id IN (SELECT claim_id FROM unchanged) THEN 'kept'
        ELSE 'changed'
    END AS outcome,
    remaining.member_id, service_date, status, paid_amount, remaining.source_file, remaining.loaded_at,
    line_of_business, provider_name
FROM (SELECT claim_id FROM merge_claims)
LEFT JOIN remaining USING (claim_id)
LEFT JOIN merge_patients USING (member_id)
LEFT JOIN providers USING (provider_npi)
