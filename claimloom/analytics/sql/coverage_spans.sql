-- A span opens with a period whose day before no other period covers.
-- uses: coverage_periods
WITH usable AS (
    SELECT * FROM coverage_periods WHERE status = 'active' AND coverage_end >= coverage_start
), openings AS (
    SELECT own.member_id, own.coverage_start AS span_start
    FROM usable AS own
    ANTI JOIN usable AS other
        ON other.member_id = own.member_id
        AND own.coverage_start - 1 BETWEEN other.coverage_start AND other.coverage_end
)
SELECT
    usable.member_id,
    span_start,
    max(coverage_end) AS span_end,
    count(*) AS periods,
    (span_start - lag(span_end) OVER (PARTITION BY usable.member_id ORDER BY span_start) - 1)::INTEGER AS gap_days
FROM usable ASOF JOIN openings ON usable.member_id = openings.member_id AND coverage_start >= span_start
GROUP BY usable.member_id, span_start
