-- uses: typed_claims
SELECT
    * EXCLUDE (repaired) REPLACE (min(loaded_at) OVER claim AS loaded_at),
    count(*) FILTER (repaired) OVER claim AS repaired_rows,
    bool_and(repaired) OVER claim AS was_new
FROM (
    SELECT
        * EXCLUDE (unstaged) REPLACE (
            coalesce(claim_id, unstaged.other_claim_id) AS claim_id,
            coalesce(member_id, unstaged.other_member_id) AS member_id
        ),
        typed_claims.claim_id IS NULL OR typed_claims.member_id IS NULL AS repaired
    FROM typed_claims
) AS fixed
WHERE claim_id IS NOT NULL AND member_id IS NOT NULL
WINDOW claim AS (PARTITION BY claim_id)
QUALIFY repaired_rows > 0 AND 1 = row_number() OVER (
    PARTITION BY claim_id
    ORDER BY fixed.loaded_at DESC, source_file DESC, member_id DESC, service_date DESC, status DESC,
        claim_type DESC, place_of_service DESC, primary_dx_code DESC, provider_npi DESC,
        billed_amount DESC, allowed_amount DESC, paid_amount DESC, member_liability DESC,
        requires_prior_auth DESC
)
