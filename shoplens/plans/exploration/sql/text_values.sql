-- uses: typed_products
-- One row per product row and text column, nulls included.
SELECT column_name, value
FROM (SELECT COLUMNS('_name$|_url$|_status$|^origin$') FROM typed_products)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
