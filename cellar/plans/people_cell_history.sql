WITH cells AS (
  SELECT rowkey, seq, unnest(['name', 'age', 'height']) AS column_name, unnest([name, age, height]) AS value
  FROM (SELECT rowkey, NULL AS seq, name, age, height FROM people
        UNION ALL SELECT rowkey, seq, name, age, height FROM people_updates)
), versions AS (
  SELECT rowkey, column_name, seq, max(value) AS value FROM cells WHERE value IS NOT NULL GROUP BY ALL
)
SELECT rowkey, column_name, row_number() OVER w AS version, value, seq AS valid_from, lead(seq) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY rowkey, column_name ORDER BY seq NULLS FIRST)
