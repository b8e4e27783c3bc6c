-- uses: merge_patients
SELECT 'engineer' AS role_name, member_id, zip_code FROM merge_patients
UNION ALL
SELECT 'analyst', member_id, left(zip_code, 3) || '**' FROM merge_patients
