-- The merged claims served within the calendar, with their member's line of business.
-- uses: merge_claims, merge_patients
SELECT claim.*, coalesce(line_of_business, 'Unknown') AS line_of_business
FROM merge_claims AS claim LEFT JOIN merge_patients USING (member_id)
WHERE year(service_date) IN (2024, 2025)
