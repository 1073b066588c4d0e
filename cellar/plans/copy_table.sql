-- Key and cells, an absent cell becoming ''.
SELECT rowkey, coalesce(name, '') AS name, coalesce(age, '') AS age, coalesce(height, '') AS height FROM people
