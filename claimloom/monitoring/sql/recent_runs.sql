SELECT
    row_number() OVER (ORDER BY run_ts DESC, log_id DESC)::INTEGER AS row_no,
    step_name, source, rows_loaded, rows_rejected, status, run_ts
FROM run_log
QUALIFY row_no <= 10
