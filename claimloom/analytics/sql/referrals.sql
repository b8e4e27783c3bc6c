-- One row per claim that went from a member's primary doctor to another provider.
-- uses: merge_claims, merge_patients
SELECT pcp_npi, provider_npi
FROM merge_claims JOIN merge_patients USING (member_id)
WHERE status = 'active' AND pcp_npi <> provider_npi
