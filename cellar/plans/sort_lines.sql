-- Rank of every landed line in byte order; equal lines take consecutive positions.
SELECT row_number() OVER (ORDER BY value) AS pos, value FROM people_lines
