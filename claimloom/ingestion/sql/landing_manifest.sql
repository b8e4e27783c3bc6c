-- The listing of the landing folder, except for the size of each file on disk.
-- uses: landed_files
SELECT
    landed_at::DATE AS landing_day, feed, file_name,
    strlen(content) AS size_bytes, md5(content) AS content_md5, false AS missing
FROM landed_files
UNION ALL
SELECT *, NULL, NULL, NULL, true
FROM (
    SELECT landed_at::DATE, unnest(['claims', 'patients', 'coverage', 'prior_auth']) FROM landed_files
    EXCEPT
    SELECT landed_at::DATE, feed FROM landed_files
)
