-- Each period of each member as last delivered.
-- uses: coverage_deliveries
SELECT DISTINCT ON (member_id, coverage_start) *
FROM coverage_deliveries
WHERE coverage_start IS NOT NULL
ORDER BY age
