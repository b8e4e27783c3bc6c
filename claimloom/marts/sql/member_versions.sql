-- Every version of every member.
-- uses: patient_deliveries
SELECT
    * EXCLUDE (source_file, loaded_at, age, tracked),
    loaded_at AS valid_from,
    lead(loaded_at) OVER (PARTITION BY member_id ORDER BY loaded_at) AS valid_to
FROM (
    SELECT *, [plan_type, state, zip_code, pcp_npi, line_of_business] AS tracked
    FROM (SELECT DISTINCT ON (member_id, loaded_at) * FROM patient_deliveries ORDER BY age)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY member_id ORDER BY loaded_at)
)
