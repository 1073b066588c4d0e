WITH timed AS (
  SELECT *, CASE WHEN regexp_matches(rowkey, '_[0-9]{19}$') AND CAST(right(rowkey, 19) AS HUGEINT) <= 9223372036854775807
                 THEN 9223372036854775807 - CAST(right(rowkey, 19) AS HUGEINT) END AS ms
  FROM phone
), marked AS (
  SELECT *, coalesce(ms < epoch_ms(TIMESTAMP '2025-07-01') - 28800000, FALSE) AS expired FROM timed
)
SELECT rowkey, name, age, CASE WHEN NOT expired THEN dnum END AS dnum, CASE WHEN NOT expired THEN date END AS date,
       CASE WHEN NOT expired THEN length END AS length, CASE WHEN NOT expired THEN type END AS type, CASE WHEN NOT expired THEN dayPhone END AS dayPhone
FROM marked WHERE NOT expired OR name IS NOT NULL OR age IS NOT NULL
