-- uses: requests_with_lines, pa_metrics
SELECT
    count(*) AS total_requests,
    count(*) FILTER (status = 'approved') AS total_approved,
    count(*) FILTER (status = 'denied') AS total_denied,
    (
        SELECT ((2 * sum(tenths) + sign(sum(tenths)) * count(tenths)) // nullif(2 * count(tenths), 0) * 0.1)
        FROM (SELECT (avg_decision_days * 10)::BIGINT AS tenths FROM pa_metrics)
    )::DECIMAL(18, 1) AS avg_decision_days,
    ((20 * sum(days_if_decided) + sign(sum(days_if_decided)) * count(days_if_decided))
        // nullif(2 * count(days_if_decided), 0) * 0.1)::DECIMAL(18, 1) AS weighted_decision_days
FROM requests_with_lines
