-- The roles with grants, and the two that exist without any.
SELECT role_name, role_name IN ('engineer', 'admin') AS is_privileged, list(line_of_business) AS granted
FROM (SELECT * FROM role_lob_mapping UNION ALL VALUES ('engineer', NULL), ('guest', NULL))
WHERE role_name IS NOT NULL
GROUP BY role_name
