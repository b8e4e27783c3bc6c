-- uses: typed_patients
SELECT * EXCLUDE (unstaged) FROM typed_patients WHERE member_id IS NOT NULL
