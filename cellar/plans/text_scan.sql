-- Every landed line as landed.
SELECT file_name, line_no, value FROM people_lines
