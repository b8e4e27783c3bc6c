-- uses: recent_runs
SELECT
    count(*) AS runs,
    count(*) FILTER (status = 'SUCCESS') AS successful_runs,
    coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
    coalesce(sum(rows_rejected), 0)::BIGINT AS rows_rejected
FROM recent_runs
