-- uses: claim_deliveries
SELECT * EXCLUDE (age), count(*) OVER (PARTITION BY claim_id) AS rows_seen
FROM claim_deliveries
QUALIFY age = 1
