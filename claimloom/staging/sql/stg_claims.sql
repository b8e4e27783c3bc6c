-- uses: typed_claims
SELECT * EXCLUDE (unstaged) FROM typed_claims WHERE claim_id IS NOT NULL AND member_id IS NOT NULL
