-- uses: layer_row_counts
SELECT
    sum(raw_rows)::BIGINT AS rows_read,
    sum(staging_rows)::BIGINT AS rows_loaded,
    sum(error_rows)::BIGINT AS rows_rejected
FROM layer_row_counts
