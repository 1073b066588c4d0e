WITH timed AS (
  SELECT DISTINCT pnum, date, epoch_us(try_strptime(date, '%Y%m%d%H%M%S')) - 28800000000 AS called
  FROM call_records WHERE pnum <> '' AND regexp_full_match(date, '[0-9]{14}')
), spans AS (
  SELECT pnum, date AS last_call, called, lead(date) OVER w AS next_call, lead(called) OVER w AS next_called
  FROM timed WHERE called >= 0 WINDOW w AS (PARTITION BY pnum ORDER BY called)
)
SELECT pnum, last_call, next_call FROM spans
WHERE coalesce(next_called, (SELECT max(epoch_us(arrived_at)) FROM call_records)) - called > 30 * 86400000000
