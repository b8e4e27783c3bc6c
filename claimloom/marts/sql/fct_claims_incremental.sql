-- uses: claim_states, merged_claims_at_cutoff
SELECT DISTINCT ON (claim_id) * EXCLUDE (claim_state, newest)
FROM (SELECT *, (SELECT max(service_date) FROM merged_claims_at_cutoff) AS newest FROM claim_states)
WHERE claim_state = 'at cutoff' OR (claim_state = 'now' AND (newest IS NULL OR service_date > newest))
ORDER BY claim_state = 'now' DESC
