WITH deliveries AS (
    -- One row per delivery id; equal seq means an identical row.
    SELECT DISTINCT * FROM call_records
), keyed AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{14}') AND epoch_ms(try_strptime(date, '%Y%m%d%H%M%S')) - 28800000 >= 0 THEN epoch_ms(try_strptime(date, '%Y%m%d%H%M%S')) - 28800000 END AS ms FROM deliveries
), usable AS (
    SELECT *, pnum || '_' || CAST(9223372036854775807 - ms AS VARCHAR) AS rowkey
    FROM keyed WHERE pnum IS NOT NULL AND pnum <> '' AND ms IS NOT NULL
), bodies AS (
    SELECT pnum, substr(date, 1, 8) AS day, seq,
           dnum IS NULL OR date IS NULL OR length IS NULL OR type IS NULL AS incomplete,
           '0A' || CASE WHEN octet_length(encode(dnum)) < 128 THEN lpad(hex(octet_length(encode(dnum))), 2, '0') WHEN octet_length(encode(dnum)) < 16384 THEN lpad(hex((octet_length(encode(dnum)) & 127) | 128), 2, '0') || lpad(hex(octet_length(encode(dnum)) >> 7), 2, '0') ELSE lpad(hex((octet_length(encode(dnum)) & 127) | 128), 2, '0') || lpad(hex(((octet_length(encode(dnum)) >> 7) & 127) | 128), 2, '0') || lpad(hex(octet_length(encode(dnum)) >> 14), 2, '0') END || hex(encode(dnum)) || '12' || CASE WHEN octet_length(encode(date)) < 128 THEN lpad(hex(octet_length(encode(date))), 2, '0') WHEN octet_length(encode(date)) < 16384 THEN lpad(hex((octet_length(encode(date)) & 127) | 128), 2, '0') || lpad(hex(octet_length(encode(date)) >> 7), 2, '0') ELSE lpad(hex((octet_length(encode(date)) & 127) | 128), 2, '0') || lpad(hex(((octet_length(encode(date)) >> 7) & 127) | 128), 2, '0') || lpad(hex(octet_length(encode(date)) >> 14), 2, '0') END || hex(encode(date)) || '1A' || CASE WHEN octet_length(encode(length)) < 128 THEN lpad(hex(octet_length(encode(length))), 2, '0') WHEN octet_length(encode(length)) < 16384 THEN lpad(hex((octet_length(encode(length)) & 127) | 128), 2, '0') || lpad(hex(octet_length(encode(length)) >> 7), 2, '0') ELSE lpad(hex((octet_length(encode(length)) & 127) | 128), 2, '0') || lpad(hex(((octet_length(encode(length)) >> 7) & 127) | 128), 2, '0') || lpad(hex(octet_length(encode(length)) >> 14), 2, '0') END || hex(encode(length)) || '22' || CASE WHEN octet_length(encode(type)) < 128 THEN lpad(hex(octet_length(encode(type))), 2, '0') WHEN octet_length(encode(type)) < 16384 THEN lpad(hex((octet_length(encode(type)) & 127) | 128), 2, '0') || lpad(hex(octet_length(encode(type)) >> 7), 2, '0') ELSE lpad(hex((octet_length(encode(type)) & 127) | 128), 2, '0') || lpad(hex(((octet_length(encode(type)) >> 7) & 127) | 128), 2, '0') || lpad(hex(octet_length(encode(type)) >> 14), 2, '0') END || hex(encode(type)) AS body
    FROM usable
)
SELECT pnum || '_' || CAST(9223372036854775807 - (CASE WHEN regexp_full_match(day || '000000', '[0-9]{14}') AND epoch_ms(try_strptime(day || '000000', '%Y%m%d%H%M%S')) - 28800000 >= 0 THEN epoch_ms(try_strptime(day || '000000', '%Y%m%d%H%M%S')) - 28800000 END) AS VARCHAR) AS rowkey,
       CAST(count(*) AS INTEGER) AS n_calls,
       CASE WHEN bool_or(incomplete) THEN NULL
            ELSE unhex(string_agg('0A' || CASE WHEN (length(body) // 2) < 128 THEN lpad(hex((length(body) // 2)), 2, '0') WHEN (length(body) // 2) < 16384 THEN lpad(hex(((length(body) // 2) & 127) | 128), 2, '0') || lpad(hex((length(body) // 2) >> 7), 2, '0') ELSE lpad(hex(((length(body) // 2) & 127) | 128), 2, '0') || lpad(hex((((length(body) // 2) >> 7) & 127) | 128), 2, '0') || lpad(hex((length(body) // 2) >> 14), 2, '0') END || body, '' ORDER BY seq)) END AS dayPhone
FROM bodies GROUP BY pnum, day
