WITH parsed AS (
    -- Split at every comma, then drop trailing empty fields: '' is one empty field, ',,,' none.
    SELECT file_name, line_no, value,
           CASE WHEN value = '' THEN ['']
                WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS fields
    FROM people_lines
), ranked AS (
    SELECT fields[1] AS rowkey, fields[2] AS name, fields[3] AS age, fields[4] AS height,
           row_number() OVER (PARTITION BY fields[1] ORDER BY file_name DESC, line_no DESC) AS rn
    FROM parsed
    WHERE len(fields) = 4 AND fields[1] <> ''
)
SELECT rowkey, name, age, height FROM ranked WHERE rn = 1
