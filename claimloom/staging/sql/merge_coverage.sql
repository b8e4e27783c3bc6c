-- uses: coverage_deliveries
SELECT * EXCLUDE (age) REPLACE (min(loaded_at) OVER (PARTITION BY member_id) AS loaded_at)
FROM coverage_deliveries
QUALIFY age = 1
