SELECT rowkey, dnum, date, length, type, CAST(row_number() OVER (ORDER BY rowkey) AS INTEGER) AS pos
FROM phone
WHERE CASE WHEN contains(rowkey, '_') THEN regexp_extract(rowkey, '^(.*)_', 1, 's') ELSE rowkey END = '18655501234'
  AND coalesce(dnum, date, length, type) IS NOT NULL AND coalesce(type, '1') = '1'
