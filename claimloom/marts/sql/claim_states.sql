-- Claims with their fact columns in three states: at the July 2025 cutoff, now, and after the
-- change log.
-- uses: merged_claims_at_cutoff, merge_claims, claims_after_changes, patient_deliveries, provider_sightings
WITH members AS (
    SELECT DISTINCT ON (horizon, member_id) *
    FROM (SELECT *, unnest([TIMESTAMP '2025-07-01', 'infinity']) AS horizon FROM patient_deliveries)
    WHERE loaded_at < horizon
    ORDER BY age
), providers AS (
    SELECT DISTINCT ON (horizon, provider_npi) *
    FROM (SELECT *, unnest([TIMESTAMP '2025-07-01', 'infinity']) AS horizon FROM provider_sightings)
    WHERE loaded_at < horizon
    ORDER BY loaded_at DESC, provider_name DESC, provider_specialty DESC
), claims AS (
    SELECT *, (paid_amount * 100)::HUGEINT AS paid_cents, (billed_amount * 100)::HUGEINT AS billed_cents
    FROM (
        SELECT 'at cutoff' AS claim_state, TIMESTAMP '2025-07-01' AS horizon, * FROM merged_claims_at_cutoff
        UNION ALL SELECT 'now', TIMESTAMP 'infinity', * FROM merge_claims
        UNION ALL SELECT 'changed', TIMESTAMP 'infinity', * FROM claims_after_changes
    )
)
SELECT
    claim_state, claim_id, member_id, provider_npi, service_date,
    CASE WHEN year(service_date) IN (2024, 2025) THEN service_date END AS date_key,
    plan_type AS member_plan_type, line_of_business, state AS member_state,
    provider_name, provider_specialty,
    status, claim_type, place_of_service, primary_dx_code, requires_prior_auth,
    billed_amount, allowed_amount, paid_amount, member_liability,
    (allowed_amount - paid_amount)::DECIMAL(13, 2) AS contractual_adjustment,
    (billed_amount - allowed_amount)::DECIMAL(13, 2) AS write_off_amount,
    (if(billed_cents > 0, (20000 * paid_cents + sign(paid_cents) * billed_cents) // (2 * billed_cents), 0)
        * 0.01)::DECIMAL(18, 2) AS payment_rate_pct,
    claims.source_file, claims.loaded_at
FROM claims
LEFT JOIN members USING (horizon, member_id)
LEFT JOIN providers USING (horizon, provider_npi)
