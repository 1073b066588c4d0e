-- type equal to '1' byte for byte, or absent.
SELECT rowkey, name, age, dnum, date, length, type, dayPhone FROM phone WHERE type IS NULL OR type = '1'
