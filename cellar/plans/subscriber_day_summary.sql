-- Stored call rows grouped by subscriber and the UTC+08:00 day of the time in their key.
WITH rows AS (
    SELECT regexp_extract(rowkey, '^(.*)_([0-9]{19})$', 1) AS pnum,
           TRY_CAST(regexp_extract(rowkey, '^(.*)_([0-9]{19})$', 2) AS BIGINT) AS d,
           type, length
    FROM phone
    WHERE regexp_full_match(rowkey, '.*_[0-9]{19}')
      AND (dnum IS NOT NULL OR date IS NOT NULL OR length IS NOT NULL OR type IS NOT NULL)
)
SELECT pnum,
       strftime(make_timestamp((9223372036854775807 - d) * 1000 + 28800000000), '%Y%m%d') AS day,
       count(*) AS n_calls,
       count(*) FILTER (WHERE type = '1') AS n_outgoing,
       count(*) FILTER (WHERE type = '0') AS n_incoming,
       coalesce(sum(CASE WHEN regexp_full_match(length, '[0-9]{1,30}') THEN CAST(length AS DECIMAL(38, 0)) END), 0) AS total_length,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(length, '[0-9]{1,30}'), false)) AS n_without_length
FROM rows
WHERE d IS NOT NULL
GROUP BY pnum, day
