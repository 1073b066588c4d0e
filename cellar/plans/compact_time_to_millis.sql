-- Epoch ms of date at UTC+08:00; NULL unless 14 digits naming a real time at or after 1970.
SELECT DISTINCT seq, date, CASE WHEN regexp_full_match(date, '[0-9]{14}') AND epoch_ms(try_strptime(date, '%Y%m%d%H%M%S')) - 28800000 >= 0 THEN epoch_ms(try_strptime(date, '%Y%m%d%H%M%S')) - 28800000 END AS ms FROM call_records
