-- The UTF-8 bytes of each cell; NULL stays NULL.
SELECT rowkey, encode(name) AS name, encode(age) AS age, encode(height) AS height FROM people
