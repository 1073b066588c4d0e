WITH timed AS (
  SELECT DISTINCT seq, pnum, date, length, epoch_ms(try_strptime(date, '%Y%m%d%H%M%S')) // 1000 - 28800 AS first
  FROM call_records
  WHERE pnum <> '' AND regexp_full_match(date, '[0-9]{14}') AND regexp_full_match(length, '[0-9]{1,9}')
), calls AS (
  SELECT *, first + CAST(length AS BIGINT) AS after FROM timed WHERE first >= 0 AND CAST(length AS BIGINT) > 0
)
SELECT a.seq, a.pnum, a.date, a.length, count(*) AS n_overlaps
FROM calls a JOIN calls b ON a.pnum = b.pnum AND a.seq <> b.seq AND a.first < b.after AND b.first < a.after
GROUP BY ALL
