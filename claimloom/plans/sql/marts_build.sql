-- uses: calendar_days, current_providers, member_versions, fct_claims, pa_metrics
SELECT table_name, row_count, distinct_keys, coalesce(control, 0)::DECIMAL(22, 2) AS control_total
FROM (
    SELECT 'fct_claims', count(*), count(DISTINCT claim_id), sum(paid_amount) FILTER (member_plan_type IS NOT NULL)
    FROM fct_claims
    UNION ALL
    SELECT 'dim_date', count(*), count(DISTINCT date_day), count(*) FILTER (isodow(date_day) > 5)
    FROM calendar_days
    UNION ALL
    SELECT 'dim_provider', count(*), count(DISTINCT provider_npi), count(provider_specialty)
    FROM current_providers
    UNION ALL
    SELECT 'dim_member', count(*), count(DISTINCT member_id), count(valid_to)
    FROM member_versions
    UNION ALL
    SELECT 'pa_metrics_mart', count(*), count(DISTINCT line_of_business), sum(total_requests)::BIGINT
    FROM pa_metrics
) AS totals (table_name, row_count, distinct_keys, control)
