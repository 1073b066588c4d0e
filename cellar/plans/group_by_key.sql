-- Every put, unchanged.
SELECT rowkey, seq, name, age, height FROM people_updates
