-- uses: known_roles, member_versions
SELECT role_name, member_versions.* REPLACE (
    if(is_privileged, dob, NULL) AS dob,
    if(is_privileged, zip_code, left(zip_code, 3) || '**') AS zip_code
)
FROM known_roles JOIN member_versions ON is_privileged OR list_contains(granted, line_of_business)
