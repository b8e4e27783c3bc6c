-- The merged claims as the loads before July 2025 left them.
-- uses: claim_deliveries
SELECT * EXCLUDE (age) REPLACE (min(loaded_at) OVER (PARTITION BY claim_id) AS loaded_at)
FROM claim_deliveries
WHERE claim_deliveries.loaded_at < '2025-07-01'
QUALIFY age = min(age) OVER (PARTITION BY claim_id)
