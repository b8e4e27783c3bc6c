-- Rates and means are worked out in whole tenths, because DuckDB divides in floating point.
-- uses: requests_with_lines
WITH lines AS (
    SELECT
        line,
        count(*) AS requests,
        histogram(status) AS statuses,
        histogram(urgency) AS urgencies,
        count(*) FILTER (appeal_outcome = 'overturned') AS overturned,
        [
            list(days_if_decided),
            list(decision_days) FILTER (status = 'approved'),
            list(decision_days) FILTER (status = 'denied')
        ] AS day_lists,
        max(submitted_date) AS last_submitted
    FROM requests_with_lines
    GROUP BY line
), reasons AS (
    SELECT DISTINCT ON (line) line, denial_reason
    FROM requests_with_lines
    WHERE denial_reason IS NOT NULL
    GROUP BY line, denial_reason
    ORDER BY count(*) DESC, denial_reason
)
SELECT
    line AS line_of_business,
    requests AS total_requests,
    coalesce(statuses['approved'], 0)::BIGINT AS approved_count,
    coalesce(statuses['denied'], 0)::BIGINT AS denied_count,
    coalesce(statuses['pending'], 0)::BIGINT AS pending_count,
    coalesce(statuses['appealed'], 0)::BIGINT AS appealed_count,
    ((2000 * approved_count + requests) // (2 * requests) * 0.1)::DECIMAL(18, 1) AS approval_rate_pct,
    ((2000 * denied_count + requests) // (2 * requests) * 0.1)::DECIMAL(18, 1) AS denial_rate_pct,
    means[1] AS avg_decision_days,
    means[2] AS avg_approved_days,
    means[3] AS avg_denied_days,
    overturned AS appeals_overturned,
    ((2000 * overturned + appealed_count) // nullif(2 * appealed_count, 0) * 0.1)::DECIMAL(18, 1)
        AS appeal_overturn_rate_pct,
    coalesce(urgencies['urgent'], 0)::BIGINT AS urgent_count,
    coalesce(urgencies['emergent'], 0)::BIGINT AS emergent_count,
    coalesce(urgencies['routine'], 0)::BIGINT AS routine_count,
    denial_reason AS most_common_denial_reason,
    last_submitted AS latest_submitted_date,
    TIMESTAMP '2026-01-16 09:00:00' AS mart_refreshed_at
FROM (
    SELECT *, [
        ((20 * list_sum(days) + sign(list_sum(days)) * list_count(days))
            // nullif(2 * list_count(days), 0) * 0.1)::DECIMAL(18, 1)
        FOR days IN day_lists
    ] AS means
    FROM lines
)
LEFT JOIN reasons USING (line)
