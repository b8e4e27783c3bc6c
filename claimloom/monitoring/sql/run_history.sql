SELECT
    * EXCLUDE (last_success),
    ((20000 * rows_rejected::HUGEINT + sign(rows_rejected) * abs(rows_loaded + rows_rejected))
        // nullif(2 * (rows_loaded + rows_rejected), 0) * 0.01)::DECIMAL(18, 2) AS reject_pct,
    last_success
FROM (
    SELECT
        step_name,
        date_trunc('month', run_ts)::DATE AS run_month,
        count(*) AS runs,
        count(*) FILTER (status = 'SUCCESS') AS succeeded,
        count(*) FILTER (status = 'FAILED') AS failed,
        count(*) FILTER (status = 'SKIPPED') AS skipped,
        coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
        coalesce(sum(rows_rejected), 0)::BIGINT AS rows_rejected,
        max(run_ts) FILTER (status = 'SUCCESS') AS last_success
    FROM run_log
    GROUP BY ALL
)
