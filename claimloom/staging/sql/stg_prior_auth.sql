-- uses: typed_requests
SELECT * EXCLUDE (raw_data) FROM typed_requests WHERE pa_id IS NOT NULL AND member_id IS NOT NULL
