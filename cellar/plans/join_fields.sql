SELECT rowkey, coalesce(name, 'null') || ',' || coalesce(age, 'null') || ',' || coalesce(height, 'null') AS line
FROM people
