SELECT rowkey,
       'dnum :' || coalesce(dnum, 'null') || chr(9) || 'date :' || coalesce(date, 'null') || chr(9) ||
       'length :' || coalesce(length, 'null') || chr(9) || 'type :' || coalesce(type, 'null') AS detail,
       coalesce(dnum, 'null') || ' - ' || coalesce(date, 'null') || ' - ' || coalesce(type, 'null') || ' - ' || coalesce(length, 'null') AS short
FROM phone WHERE (dnum IS NOT NULL OR date IS NOT NULL OR length IS NOT NULL OR type IS NOT NULL)
