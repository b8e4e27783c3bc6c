-- A refreshed fact equals one that is built from scratch.
-- uses: fct_claims
SELECT * FROM fct_claims
