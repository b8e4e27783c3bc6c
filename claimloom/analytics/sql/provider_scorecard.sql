-- uses: current_providers, merge_claims, merge_prior_auth
SELECT
    *,
    ((2000 * denied + requests) // nullif(2 * requests, 0) * 0.1)::DECIMAL(18, 1) AS denial_rate_pct,
    rank() OVER (PARTITION BY provider_specialty ORDER BY total_paid DESC) AS specialty_rank
FROM (
    SELECT
        *,
        (SELECT count(*) FROM merge_prior_auth WHERE requesting_npi = provider_npi) AS requests,
        (SELECT count(*) FROM merge_prior_auth WHERE requesting_npi = provider_npi AND status = 'denied') AS denied
    FROM (
        SELECT
            current_providers.*,
            count(claim_id) AS claims,
            count(DISTINCT member_id) AS members,
            coalesce(sum(billed_amount), 0)::DECIMAL(22, 2) AS total_billed,
            coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS total_paid
        FROM current_providers
        LEFT JOIN (SELECT * FROM merge_claims WHERE status = 'active') USING (provider_npi)
        GROUP BY ALL
    )
)
