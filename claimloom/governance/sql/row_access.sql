-- uses: known_roles, merge_claims, merge_patients
SELECT role_name, claim_id, member_id, line_of_business, service_date, paid_amount
FROM merge_claims
LEFT JOIN merge_patients USING (member_id)
JOIN known_roles ON is_privileged OR list_contains(granted, line_of_business)
