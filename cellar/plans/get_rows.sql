-- Requests joined to phone rows on exact key bytes.
SELECT r.request_id, p.rowkey, p.name, p.age, p.dnum, p.date, p.length, p.type, p.dayPhone
FROM key_requests r JOIN phone p ON p.rowkey = r.rowkey
