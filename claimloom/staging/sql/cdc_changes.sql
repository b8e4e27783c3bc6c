-- uses: merged_claims_at_cutoff, claims_after_changes
SELECT 'insert' AS op, * EXCLUDE (source_file, loaded_at), NULL::VARCHAR AS changed_fields
FROM claims_after_changes ANTI JOIN merged_claims_at_cutoff USING (claim_id)
UNION ALL
SELECT 'delete', * EXCLUDE (source_file, loaded_at), NULL
FROM merged_claims_at_cutoff ANTI JOIN claims_after_changes USING (claim_id)
UNION ALL
SELECT 'update', new.* EXCLUDE (source_file, loaded_at), array_to_string([
    field FOR field IN json_keys(to_json(new))
    IF field NOT IN ('source_file', 'loaded_at')
        AND json_extract_string(to_json(new), field) IS DISTINCT FROM json_extract_string(to_json(old), field)
], ',') AS changed
FROM claims_after_changes AS new JOIN merged_claims_at_cutoff AS old ON new.claim_id = old.claim_id
WHERE changed <> ''
