-- Staged coverage rows numbered from the latest delivery of each member (age 1) backwards.
-- uses: stg_coverage
SELECT *, row_number() OVER (
    PARTITION BY member_id
    ORDER BY loaded_at DESC, source_file DESC, subscriber_id DESC, plan_id DESC, plan_name DESC,
        plan_type DESC, group_id DESC, coverage_start DESC, coverage_end DESC, payor DESC,
        line_of_business DESC, status DESC
) AS age
FROM stg_coverage
