WITH puts AS (
  SELECT rowkey, seq, unnest(['name', 'age', 'height']) AS column_name, unnest([name, age, height]) AS value FROM people_updates
), written AS (
  SELECT 'log' AS origin, rowkey, seq, column_name, value FROM people_log WHERE column_name IN ('name', 'age', 'height')
  UNION ALL SELECT 'batch', rowkey, seq, column_name, value FROM puts
), newest AS (
  SELECT origin, rowkey, column_name, max({'v': seq, 'x': value}).x AS value FROM written WHERE value IS NOT NULL GROUP BY ALL
), current AS (
  SELECT origin, rowkey, max(value) FILTER (column_name = 'name') AS name, max(value) FILTER (column_name = 'age') AS age,
         max(value) FILTER (column_name = 'height') AS height
  FROM newest GROUP BY ALL
), tables AS (
  SELECT p.origin, p.rowkey, coalesce(c.name, p.name) AS name, coalesce(c.age, p.age) AS age, coalesce(c.height, p.height) AS height
  FROM (SELECT unnest(['log', 'batch']) AS origin, * FROM people) p LEFT JOIN current c USING (origin, rowkey)
  UNION ALL SELECT origin, rowkey, name, age, height FROM current WHERE rowkey NOT IN (SELECT rowkey FROM people)
)
SELECT rowkey, l.name, l.age, l.height,
       CASE WHEN b.origin IS NULL THEN 'only_log' WHEN l.origin IS NULL THEN 'only_batch'
            WHEN (l.name, l.age, l.height) IS NOT DISTINCT FROM (b.name, b.age, b.height) THEN 'same' ELSE 'differs' END AS status
FROM (FROM tables WHERE origin = 'log') l FULL JOIN (FROM tables WHERE origin = 'batch') b USING (rowkey)
