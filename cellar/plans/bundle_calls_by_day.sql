WITH deliveries AS (
    -- One row per delivery id; equal seq means an identical row.
    SELECT DISTINCT * FROM call_records
), keyed AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{14}') AND epoch_ms(try_strptime(date, '%Y%m%d%H%M%S')) - 28800000 >= 0 THEN epoch_ms(try_strptime(date, '%Y%m%d%H%M%S')) - 28800000 END AS ms FROM deliveries
), usable AS (
    SELECT *, pnum || '_' || CAST(9223372036854775807 - ms AS VARCHAR) AS rowkey
    FROM keyed WHERE pnum IS NOT NULL AND pnum <> '' AND ms IS NOT NULL
)
SELECT pnum || '_' || CAST(9223372036854775807 - (CASE WHEN regexp_full_match(substr(date, 1, 8) || '000000', '[0-9]{14}') AND epoch_ms(try_strptime(substr(date, 1, 8) || '000000', '%Y%m%d%H%M%S')) - 28800000 >= 0 THEN epoch_ms(try_strptime(substr(date, 1, 8) || '000000', '%Y%m%d%H%M%S')) - 28800000 END) AS VARCHAR) AS rowkey, pnum, substr(date, 1, 8) AS day,
       list(struct_pack(dnum := dnum, date := date, length := length, type := type) ORDER BY seq) AS calls
FROM usable GROUP BY pnum, substr(date, 1, 8)
