-- Half-open key range in byte order.
SELECT rowkey, name, age, dnum, date, length, type, dayPhone FROM phone WHERE rowkey >= '18600000000' AND rowkey < '18600000010'
