-- uses: pa_metrics
SELECT
    line_of_business, total_requests, approved_count, denied_count, pending_count, appealed_count,
    approval_rate_pct, avg_decision_days
FROM pa_metrics
