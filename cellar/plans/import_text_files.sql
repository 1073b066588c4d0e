WITH written AS (
  -- A carriage return ends a line, too; one byte-order mark that opens a file is no part of it.
  SELECT DISTINCT file_name, line_no, CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_name) THEN regexp_replace(value, '^\x{FEFF}', '') ELSE value END AS value
  FROM people_lines
), pieces AS (
  SELECT file_name, line_no, unnest(string_split_regex(value, '\r\n|\r|\n')) AS value, generate_subscripts(string_split_regex(value, '\r\n|\r|\n'), 1) AS piece
  FROM written
), parsed AS (
  SELECT file_name, line_no, piece, string_split(regexp_replace(value, ',+$', ''), ',') AS fields FROM pieces
)
SELECT fields[1] AS rowkey, fields[2] AS name, fields[3] AS age, fields[4] AS height
FROM parsed WHERE len(fields) = 4 AND fields[1] <> ''
QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY file_name DESC, line_no DESC, piece DESC) = 1
