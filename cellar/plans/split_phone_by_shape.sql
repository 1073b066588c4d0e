SELECT rowkey,
       CASE WHEN dayPhone IS NOT NULL AND (dnum IS NOT NULL OR date IS NOT NULL OR length IS NOT NULL OR type IS NOT NULL) THEN 'bundle_call'
            WHEN dayPhone IS NOT NULL THEN 'bundle'
            WHEN (dnum IS NOT NULL OR date IS NOT NULL OR length IS NOT NULL OR type IS NOT NULL) THEN 'call'
            WHEN name IS NOT NULL OR age IS NOT NULL THEN 'person'
            ELSE 'empty' END AS shape
FROM phone
