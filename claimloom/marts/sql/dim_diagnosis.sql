-- uses: claim_diagnoses
SELECT
    diagnosis_code,
    min(diagnosis_display) AS diagnosis_display,
    count(DISTINCT diagnosis_display) AS display_variants,
    count(*) AS mentions
FROM claim_diagnoses
WHERE diagnosis_code IS NOT NULL
GROUP BY diagnosis_code
