-- uses: merge_claims, merge_patients, claim_codes, dim_diagnosis
SELECT
    coalesce(line_of_business, 'Unknown') AS line_of_business,
    codes.code AS diagnosis_code,
    diagnosis_display,
    count(*) AS claims,
    count(DISTINCT member_id) AS members,
    coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS total_paid,
    count(*) FILTER (primary_dx_code = codes.code) AS primary_claims,
    coalesce(sum(paid_amount) FILTER (primary_dx_code = codes.code), 0)::DECIMAL(22, 2) AS primary_paid
FROM merge_claims
LEFT JOIN merge_patients USING (member_id)
LEFT JOIN (SELECT * FROM claim_codes WHERE kind = 'diagnosis') AS codes USING (claim_id)
LEFT JOIN dim_diagnosis ON dim_diagnosis.diagnosis_code = codes.code
GROUP BY 1, 2, 3
