-- uses: merge_claims
SELECT
    claim_id,
    first_value(claim_id) OVER (service ORDER BY loaded_at, claim_id) AS original_claim_id,
    member_id, provider_npi, service_date, billed_amount, paid_amount,
    count(*) OVER service AS group_size
FROM merge_claims
WHERE status = 'active' AND provider_npi IS NOT NULL AND service_date IS NOT NULL AND billed_amount IS NOT NULL
WINDOW service AS (PARTITION BY member_id, provider_npi, service_date, billed_amount)
QUALIFY claim_id <> original_claim_id
