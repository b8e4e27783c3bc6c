-- uses: fct_claims
SELECT
    claim_id, billed_amount, allowed_amount, paid_amount,
    contractual_adjustment, write_off_amount, payment_rate_pct
FROM fct_claims
