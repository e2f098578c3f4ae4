-- Per accepted CSV record: its 29 fields as text, and as numbers where they read as one.
WITH split AS (
    SELECT record_id,
           [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS t
    FROM csv_records
    WHERE regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){29}')
), numbered AS (
    SELECT *, [TRY_CAST(regexp_extract(if(i IN (26, 28), replace(t[i], '%', ''), t[i]),
                                       '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
               FOR i IN range(1, 30)] AS parsed
    FROM split WHERE t[1] IS DISTINCT FROM 'product_id'
)
SELECT record_id, t, [CASE WHEN isfinite(x) THEN x END FOR x IN parsed] AS v FROM numbered
