SELECT rowkey, row_number() OVER (ORDER BY rowkey) AS pos FROM phone
