-- uses: typed_patients
WITH identities AS (
    SELECT member_id, loaded_at, unstaged.family_name, unstaged.given_name, unstaged.ssn
    FROM typed_patients
    WHERE member_id IS NOT NULL
)
SELECT 'engineer' AS role_name, * FROM identities
UNION ALL
SELECT 'analyst', member_id, loaded_at, if(COLUMNS(* EXCLUDE (member_id, loaded_at)) IS NULL, NULL, '***-**-XXXX')
FROM identities
