SELECT DISTINCT seq,
       '177' || lpad(CAST(seq % 100000000 AS VARCHAR), 8, '0') AS number,
       strftime(make_timestamp(epoch_us(arrived_at) + 28800000000), '%Y%m%d%H%M%S') AS stamp
FROM call_records
