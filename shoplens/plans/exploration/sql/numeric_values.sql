-- uses: typed_products
-- One row per product row and numeric column, nulls included.
WITH numbers AS (
    SELECT row_id,
           CAST(COLUMNS('^(product|category|store)_id$|price$|_count$|^is_|_rate$|sold|rating|follower') AS DOUBLE)
    FROM typed_products
)
SELECT row_id, column_name, value,
       NOT regexp_matches(column_name, '_id$|^is_') AS is_measure_or_rate,
       NOT regexp_matches(column_name, '_id$|^is_|^cancel|^return') AS is_measure
FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
