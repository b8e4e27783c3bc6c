-- uses: member_versions
SELECT
    * EXCLUDE (valid_from, valid_to),
    md5(member_id || '|' || valid_from::VARCHAR) AS scd_id,
    valid_from AS updated_at,
    valid_from,
    valid_to
FROM member_versions
