-- The merged claims with the change log applied.
-- uses: merge_claims
SELECT * FROM merge_claims ANTI JOIN claim_changes USING (claim_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, op, changed_at)
FROM (SELECT DISTINCT ON (claim_id) * FROM claim_changes ORDER BY change_id DESC)
WHERE op <> 'delete'
