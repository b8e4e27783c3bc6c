-- uses: member_versions
SELECT member_id, plan_type, state, zip_code, pcp_npi, line_of_business, valid_from, valid_to
FROM member_versions
