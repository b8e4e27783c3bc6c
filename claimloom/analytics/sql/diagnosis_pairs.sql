-- uses: claim_codes
WITH coded AS (
    SELECT claim_id, code, count(*) OVER (PARTITION BY code) AS claims
    FROM claim_codes
    WHERE kind = 'diagnosis'
)
SELECT *, pair_claims::DOUBLE * (SELECT count(DISTINCT claim_id) FROM coded) / claims_a / claims_b AS lift
FROM (
    SELECT a.code AS code_a, b.code AS code_b, count(*) AS pair_claims, a.claims AS claims_a, b.claims AS claims_b
    FROM coded AS a JOIN coded AS b ON a.claim_id = b.claim_id AND a.code < b.code
    GROUP BY ALL
)
