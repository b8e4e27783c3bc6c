-- The lines that a dry run must report; the wording of each problem is not fixed.
-- uses: checked_lines
SELECT file_name, line_no, line_text FROM checked_lines WHERE is_malformed
