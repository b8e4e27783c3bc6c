-- The amounts whose quantiles are estimated.
-- uses: merge_claims
SELECT
    coalesce(claim_type, 'Unknown') AS claim_type,
    coalesce(place_of_service, 'Unknown') AS place_of_service,
    list(paid_amount ORDER BY paid_amount) AS amounts
FROM merge_claims
WHERE status = 'active' AND paid_amount IS NOT NULL
GROUP BY ALL
