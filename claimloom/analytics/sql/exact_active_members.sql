-- The true distinct counts that the sketches estimate.
-- uses: calendar_claims
SELECT
    line_of_business,
    period_label,
    count(*) AS claims,
    count(DISTINCT member_id) AS members,
    count(DISTINCT provider_npi) AS providers
FROM (
    SELECT *, unnest([strftime(service_date, '%Y-%m'), strftime(service_date, '%Y'), 'all']) AS period_label
    FROM calendar_claims
)
GROUP BY ALL
