-- One subscriber's call rows with key(pnum, to) <= rowkey < key(pnum, from), newest first.
-- key(p, t) = p || '_' || (9223372036854775807 - epoch ms of t at UTC+08:00).
WITH bounds AS (
    SELECT '18655501234' || '_' || CAST(9223372036854775807 - (epoch_ms(strptime('20250601000000', '%Y%m%d%H%M%S')) - 28800000) AS VARCHAR) AS low,
           '18655501234' || '_' || CAST(9223372036854775807 - (epoch_ms(strptime('20250501000000', '%Y%m%d%H%M%S')) - 28800000) AS VARCHAR) AS high
), rows AS (
    SELECT p.rowkey, p.dnum, p.date, p.length, p.type
    FROM phone p, bounds b
    WHERE p.rowkey >= b.low AND p.rowkey < b.high
      AND (p.dnum IS NOT NULL OR p.date IS NOT NULL OR p.length IS NOT NULL OR p.type IS NOT NULL)
)
SELECT rowkey, dnum, date, length, type,
       CAST(row_number() OVER (ORDER BY rowkey) AS INTEGER) AS pos
FROM rows
