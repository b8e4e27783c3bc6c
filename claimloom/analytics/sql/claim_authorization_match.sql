-- uses: merge_claims, merge_prior_auth, claim_codes
SELECT DISTINCT ON (claim_id)
    claim_id, claim.member_id, service_date, paid_amount, pa_id IS NOT NULL AS authorized, pa_id, decision_date
FROM merge_claims AS claim
LEFT JOIN (SELECT * FROM claim_codes WHERE kind = 'procedure') USING (claim_id)
LEFT JOIN merge_prior_auth AS request
    ON request.status = 'approved'
    AND request.member_id = claim.member_id
    AND procedure_code = code
    AND decision_date BETWEEN service_date - 90 AND service_date
WHERE requires_prior_auth
ORDER BY decision_date DESC, pa_id DESC
