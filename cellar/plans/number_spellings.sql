WITH numbers AS (
  SELECT pnum, count(DISTINCT seq) AS n_calls, regexp_replace(pnum, '^(\+86|0086)', '') AS core
  FROM call_records WHERE pnum <> '' GROUP BY pnum
), pairs AS (
  SELECT a.pnum AS pnum_a, b.pnum AS pnum_b,
         CASE WHEN a.core = b.core THEN 'prefix'
              WHEN abs(length(a.core) - length(b.core)) = 1 AND levenshtein(a.core, b.core) = 1 THEN 'digit' END AS kind,
         a.n_calls AS n_calls_a, b.n_calls AS n_calls_b
  FROM numbers a JOIN numbers b ON a.pnum < b.pnum
)
SELECT * FROM pairs WHERE kind IS NOT NULL
