SELECT rowkey, name, age, dnum, date, length, type, dayPhone FROM phone WHERE starts_with(rowkey, '18655501234') AND (type IS NULL OR type = '1')
