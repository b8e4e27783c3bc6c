-- uses: claim_deliveries
SELECT * EXCLUDE (age) REPLACE (min(loaded_at) OVER (PARTITION BY claim_id) AS loaded_at)
FROM claim_deliveries
QUALIFY age = 1
