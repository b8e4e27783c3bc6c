-- uses: claims_by_plan
SELECT
    coalesce(sum(total_claims), 0)::BIGINT AS total_claims,
    coalesce(sum(total_billed), 0)::DECIMAL(22, 2) AS total_billed,
    coalesce(sum(total_paid), 0)::DECIMAL(22, 2) AS total_paid
FROM claims_by_plan
