WITH counts AS (
  SELECT pnum, dnum, count(DISTINCT seq) AS n_calls FROM call_records WHERE pnum != '' AND dnum != '' GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pnum ORDER BY n_calls DESC, dnum) AS pos FROM counts
)
SELECT pnum, CAST(pos AS INTEGER) AS pos, dnum, n_calls FROM ranked WHERE pos <= 5
