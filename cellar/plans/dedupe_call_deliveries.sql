SELECT DISTINCT seq, pnum, dnum, date, length, type, arrived_at FROM call_records
