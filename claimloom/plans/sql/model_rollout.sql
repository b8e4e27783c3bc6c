-- uses: typed_claims, merge_patients, current_providers
WITH staged AS (
    SELECT * EXCLUDE (unstaged, code), CASE WHEN code NOT IN ('', 'null', 'NULL') THEN code END AS procedure_code
    FROM (SELECT *, json_extract_string(unstaged.doc, '$.procedure[0].code') AS code FROM typed_claims)
    WHERE claim_id IS NOT NULL AND member_id IS NOT NULL
), merged AS (
    SELECT *, min(loaded_at) OVER (PARTITION BY claim_id) AS first_loaded_at
    FROM staged
    QUALIFY 1 = row_number() OVER (
        PARTITION BY claim_id
        ORDER BY loaded_at DESC, source_file DESC, member_id DESC, service_date DESC, status DESC,
            claim_type DESC, place_of_service DESC, primary_dx_code DESC, provider_npi DESC,
            billed_amount DESC, allowed_amount DESC, paid_amount DESC, member_liability DESC,
            requires_prior_auth DESC, procedure_code DESC
    )
)
SELECT
    run_no, claim_id, member_id, service_date, plan_type AS member_plan_type, provider_name,
    CASE WHEN run_no = 3 OR runs.loaded_at >= '2025-07-01' THEN procedure_code END AS procedure_code,
    paid_amount::DECIMAL(14, 2) AS paid_amount, first_loaded_at AS loaded_at
FROM (SELECT *, unnest([2, 3]) AS run_no FROM merged) AS runs
LEFT JOIN merge_patients USING (member_id)
LEFT JOIN current_providers USING (provider_npi)
