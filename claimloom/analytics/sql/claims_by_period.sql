-- uses: merge_claims
SELECT
    grain,
    if(year(service_date) IN (2024, 2025), label, 'none') AS period_label,
    count(*) AS total_claims,
    count(DISTINCT member_id) AS members,
    sum(billed_amount)::DECIMAL(22, 2) AS total_billed,
    sum(paid_amount)::DECIMAL(22, 2) AS total_paid
FROM (
    SELECT *, unnest(['month', 'quarter', 'year', 'weekday']) AS grain, unnest([
        strftime(service_date, '%Y-%m'),
        year(service_date) || '-Q' || quarter(service_date),
        strftime(service_date, '%Y'),
        strftime(service_date, '%a')
    ]) AS label
    FROM merge_claims
)
GROUP BY ALL
