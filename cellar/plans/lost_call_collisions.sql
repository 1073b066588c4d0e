WITH deliveries AS (
    -- One row per delivery id; equal seq means an identical row.
    SELECT DISTINCT * FROM call_records
), keyed AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{14}') AND epoch_ms(try_strptime(date, '%Y%m%d%H%M%S')) - 28800000 >= 0 THEN epoch_ms(try_strptime(date, '%Y%m%d%H%M%S')) - 28800000 END AS ms FROM deliveries
), usable AS (
    SELECT *, pnum || '_' || CAST(9223372036854775807 - ms AS VARCHAR) AS rowkey
    FROM keyed WHERE pnum IS NOT NULL AND pnum <> '' AND ms IS NOT NULL
), winners AS (
    SELECT rowkey, max(seq) AS winner_seq FROM usable GROUP BY rowkey
)
SELECT u.seq, u.rowkey, w.winner_seq FROM usable u JOIN winners w ON u.rowkey = w.rowkey
WHERE u.seq < w.winner_seq
