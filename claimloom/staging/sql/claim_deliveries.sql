-- Staged claims numbered from the latest delivery of each (age 1) backwards.
-- uses: stg_claims
SELECT *, row_number() OVER (
    PARTITION BY claim_id
    ORDER BY loaded_at DESC, source_file DESC, member_id DESC, service_date DESC, status DESC,
        claim_type DESC, place_of_service DESC, primary_dx_code DESC, provider_npi DESC,
        billed_amount DESC, allowed_amount DESC, paid_amount DESC, member_liability DESC,
        requires_prior_auth DESC
) AS age
FROM stg_claims
