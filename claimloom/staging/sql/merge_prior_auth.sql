-- uses: request_deliveries
SELECT
    pa_id, latest.member_id, asked.requesting_npi, asked.procedure_code, asked.diagnosis_code,
    asked.submitted_date, latest.decision_date, latest.decision_days, latest.status,
    latest.denial_reason, latest.appeal_outcome, asked.urgency, latest.source_file, asked.loaded_at
FROM (SELECT * FROM request_deliveries WHERE age = 1) AS latest
JOIN (SELECT DISTINCT ON (pa_id) * FROM request_deliveries ORDER BY loaded_at, age) AS asked USING (pa_id)
