WITH deliveries AS (
    -- One row per delivery id; equal seq means an identical row.
    SELECT DISTINCT * FROM call_records
), keyed AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{14}') AND epoch_ms(try_strptime(date, '%Y%m%d%H%M%S')) - 28800000 >= 0 THEN epoch_ms(try_strptime(date, '%Y%m%d%H%M%S')) - 28800000 END AS ms FROM deliveries
)
SELECT seq,
       CASE WHEN pnum IS NULL OR pnum = '' THEN 'no_subscriber' ELSE 'bad_date' END AS reason,
       pnum, date
FROM keyed
WHERE pnum IS NULL OR pnum = '' OR ms IS NULL
