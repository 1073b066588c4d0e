WITH parsed AS (
    -- Split at every comma, then drop trailing empty fields: '' is one empty field, ',,,' none.
    SELECT file_name, line_no, value,
           CASE WHEN value = '' THEN ['']
                WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS fields
    FROM people_lines
)
SELECT file_name, line_no, value FROM parsed WHERE len(fields) = 4
