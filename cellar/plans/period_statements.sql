WITH req AS (
    SELECT request_id, pnum, type, CASE WHEN regexp_full_match(from_date, '[0-9]{14}') AND epoch_ms(try_strptime(from_date, '%Y%m%d%H%M%S')) - 28800000 >= 0 THEN epoch_ms(try_strptime(from_date, '%Y%m%d%H%M%S')) - 28800000 END AS from_ms, CASE WHEN regexp_full_match(to_date, '[0-9]{14}') AND epoch_ms(try_strptime(to_date, '%Y%m%d%H%M%S')) - 28800000 >= 0 THEN epoch_ms(try_strptime(to_date, '%Y%m%d%H%M%S')) - 28800000 END AS to_ms FROM period_requests
), bounds AS (
    SELECT request_id, type AS r_type,
           pnum || '_' || CAST(9223372036854775807 - to_ms AS VARCHAR) AS low,
           pnum || '_' || CAST(9223372036854775807 - from_ms AS VARCHAR) AS high
    FROM req WHERE from_ms IS NOT NULL AND to_ms IS NOT NULL AND from_ms < to_ms
), hits AS (
    SELECT b.request_id, p.rowkey, p.dnum, p.date, p.length, p.type
    FROM bounds b JOIN phone p ON p.rowkey >= b.low AND p.rowkey < b.high
    WHERE (p.dnum IS NOT NULL OR p.date IS NOT NULL OR p.length IS NOT NULL OR p.type IS NOT NULL)
      AND (b.r_type IS NULL OR p.type IS NULL OR p.type = b.r_type)
)
SELECT request_id, rowkey, dnum, date, length, type,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY rowkey) AS INTEGER) AS pos
FROM hits
