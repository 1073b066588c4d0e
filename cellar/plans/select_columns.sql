-- Key and call cells of rows holding at least one of them.
SELECT rowkey, dnum, date, length, type FROM phone WHERE (dnum IS NOT NULL OR date IS NOT NULL OR length IS NOT NULL OR type IS NOT NULL)
