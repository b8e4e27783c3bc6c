-- uses: stg_claims
SELECT claim_id, billed_amount, paid_amount, (paid_amount - billed_amount)::DECIMAL(13, 2) AS overpayment_amount
FROM stg_claims
WHERE overpayment_amount > 0
