-- uses: claim_states
SELECT * EXCLUDE (claim_state) FROM claim_states WHERE claim_state = 'now'
