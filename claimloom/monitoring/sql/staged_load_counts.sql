-- What the audit log must say about each load; its ids and messages are not fixed.
-- uses: feed_rows
SELECT
    loaded_at AS run_ts,
    'staging.' || feed AS step_name,
    'raw_layer' AS source,
    count(staged_key) AS rows_loaded,
    count(rejection_reason) AS rows_rejected,
    if(rows_loaded = 0, 'SKIPPED', 'SUCCESS') AS status,
    'engineer' AS run_by
FROM feed_rows
GROUP BY feed, loaded_at
