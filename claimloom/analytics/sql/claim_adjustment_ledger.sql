-- uses: claim_deliveries
SELECT claim_id, row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at)::INTEGER AS entry_no, * EXCLUDE (claim_id)
FROM (
    SELECT
        claim_id,
        loaded_at,
        lag(status) OVER loads AS previous_status,
        status,
        paid_amount,
        (coalesce(paid_amount, 0) - coalesce(lag(paid_amount) OVER loads, 0))::DECIMAL(13, 2) AS paid_delta
    FROM (SELECT DISTINCT ON (claim_id, loaded_at) * FROM claim_deliveries ORDER BY age)
    WINDOW loads AS (PARTITION BY claim_id ORDER BY loaded_at)
    QUALIFY row_number() OVER loads = 1
        OR status IS DISTINCT FROM previous_status
        OR paid_amount IS DISTINCT FROM lag(paid_amount) OVER loads
)
