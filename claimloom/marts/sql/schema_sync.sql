-- uses: merge_claims, stg_claims
SELECT
    claim_id,
    member_id,
    service_date,
    paid_amount::DECIMAL(14, 2) AS paid_amount,
    CASE WHEN resent THEN claim_type END AS claim_type,
    CASE WHEN resent THEN billed_amount - allowed_amount END::DECIMAL(13, 2) AS write_off_amount
FROM merge_claims
JOIN (SELECT claim_id, max(loaded_at) >= '2025-07-01' AS resent FROM stg_claims GROUP BY ALL) USING (claim_id)
