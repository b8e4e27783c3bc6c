WITH failures AS (
    SELECT coalesce(step_name, 'unknown') AS step, run_ts, log_id FROM run_log WHERE status = 'FAILED'
), openings AS (
    SELECT step, run_ts AS first_failure
    FROM failures
    QUALIFY coalesce(run_ts > lag(run_ts) OVER (PARTITION BY step ORDER BY run_ts) + INTERVAL 60 MINUTE, true)
)
SELECT
    failures.step AS step_name,
    first_failure,
    max(run_ts) AS last_failure,
    count(*) AS failures,
    min(log_id) AS first_log_id
FROM failures ASOF JOIN openings ON failures.step = openings.step AND run_ts >= first_failure
GROUP BY ALL
