-- uses: merge_claims, merged_claims_at_cutoff
SELECT
    claim_id,
    CASE WHEN old.claim_id IS NULL THEN 'missing' ELSE 'stale' END AS problem,
    new.service_date,
    old.paid_amount AS old_paid,
    new.paid_amount AS new_paid,
    (coalesce(new_paid, 0) - coalesce(old_paid, 0))::DECIMAL(13, 2) AS paid_gap
FROM (
    SELECT * EXCLUDE (source_file, loaded_at) FROM merge_claims
    EXCEPT
    SELECT * EXCLUDE (source_file, loaded_at) FROM merged_claims_at_cutoff
) AS new
LEFT JOIN merged_claims_at_cutoff AS old USING (claim_id)
WHERE coalesce(new.service_date, '-infinity') <= (SELECT max(service_date) FROM merged_claims_at_cutoff)
