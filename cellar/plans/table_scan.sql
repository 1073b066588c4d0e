-- Every phone row as stored.
SELECT rowkey, name, age, dnum, date, length, type, dayPhone FROM phone
