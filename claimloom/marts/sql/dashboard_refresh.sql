-- uses: recent_run_health, pa_kpis, claims_kpis
SELECT
    recent_run_health.*,
    total_requests AS pa_requests,
    total_approved AS pa_approved,
    total_denied AS pa_denied,
    avg_decision_days,
    claims_kpis.*
FROM recent_run_health POSITIONAL JOIN pa_kpis POSITIONAL JOIN claims_kpis
