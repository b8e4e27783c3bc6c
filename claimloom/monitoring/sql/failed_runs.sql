SELECT failure.log_id, failure.run_ts, failure.step_name, failure.source, failure.message, (
    SELECT min(later.run_ts)
    FROM run_log AS later
    WHERE later.step_name = failure.step_name AND later.status = 'SUCCESS' AND later.run_ts > failure.run_ts
) AS recovered_at
FROM run_log AS failure
WHERE failure.status = 'FAILED'
