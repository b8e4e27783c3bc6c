-- uses: merge_claims, merged_claims_at_cutoff
WITH rewritten AS (
    SELECT new.*
    FROM merge_claims AS new LEFT JOIN merged_claims_at_cutoff AS old USING (claim_id)
    WHERE new.service_date BETWEEN '2025-04-01' AND '2025-06-30'
        OR old.service_date BETWEEN '2025-04-01' AND '2025-06-30'
)
SELECT
    date_trunc('month', service_date)::DATE AS service_month,
    count(*) AS claims,
    count(*) FILTER (is_rewritten) AS restated,
    coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS total_paid
FROM (
    SELECT *, true AS is_rewritten FROM rewritten
    UNION ALL
    SELECT *, false FROM merged_claims_at_cutoff ANTI JOIN rewritten USING (claim_id)
)
GROUP BY ALL
