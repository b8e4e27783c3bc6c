SELECT nullif(role_name, '') AS role_name, nullif(line_of_business, '') AS line_of_business
FROM role_lob_mapping
