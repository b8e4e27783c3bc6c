-- uses: typed_coverage
SELECT * EXCLUDE (raw_data) FROM typed_coverage WHERE member_id IS NOT NULL
