WITH deliveries AS (
    -- One row per delivery id; equal seq means an identical row.
    SELECT DISTINCT * FROM call_records
), keyed AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{14}') AND epoch_ms(try_strptime(date, '%Y%m%d%H%M%S')) - 28800000 >= 0 THEN epoch_ms(try_strptime(date, '%Y%m%d%H%M%S')) - 28800000 END AS ms FROM deliveries
), usable AS (
    SELECT *, pnum || '_' || CAST(9223372036854775807 - ms AS VARCHAR) AS rowkey
    FROM keyed WHERE pnum IS NOT NULL AND pnum <> '' AND ms IS NOT NULL
), loaded AS (
    -- Per key and call cell, the value of the highest-seq delivery with that cell set.
    SELECT rowkey,
           arg_max(dnum, seq) FILTER (WHERE dnum IS NOT NULL) AS dnum,
           arg_max(date, seq) FILTER (WHERE date IS NOT NULL) AS date,
           arg_max(length, seq) FILTER (WHERE length IS NOT NULL) AS length,
           arg_max(type, seq) FILTER (WHERE type IS NOT NULL) AS type
    FROM usable GROUP BY rowkey
)
SELECT rowkey, dnum, date, length, type FROM loaded
