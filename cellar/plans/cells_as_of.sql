WITH written AS (
  SELECT rowkey, column_name, seq, max(value) AS value
  FROM (SELECT rowkey, seq, unnest(['name', 'age', 'height']) AS column_name, unnest([name, age, height]) AS value FROM people_updates)
  WHERE value IS NOT NULL GROUP BY ALL
), asked AS (
  SELECT DISTINCT rowkey, column_name, seq, value FROM people_log
)
SELECT a.rowkey, a.column_name, a.seq, a.value, w.value AS held, w.seq AS held_seq
FROM asked a ASOF LEFT JOIN written w ON a.rowkey = w.rowkey AND a.column_name = w.column_name AND a.seq >= w.seq
