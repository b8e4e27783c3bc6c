-- uses: merge_patients
SELECT 'engineer' AS role_name, member_id, dob FROM merge_patients
UNION ALL
SELECT 'analyst', member_id, NULL FROM merge_patients
