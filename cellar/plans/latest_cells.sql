WITH latest AS (
    -- Per key and column, the value of the highest-seq put that wrote it; ties go to the greatest value.
    SELECT rowkey,
           (max(struct_pack(s := seq, v := name)) FILTER (WHERE name IS NOT NULL)).v AS name,
           (max(struct_pack(s := seq, v := age)) FILTER (WHERE age IS NOT NULL)).v AS age,
           (max(struct_pack(s := seq, v := height)) FILTER (WHERE height IS NOT NULL)).v AS height
    FROM people_updates
    GROUP BY rowkey
)
SELECT rowkey, name, age, height FROM latest
WHERE name IS NOT NULL OR age IS NOT NULL OR height IS NOT NULL
