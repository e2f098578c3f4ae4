WITH levelled AS (
    SELECT row_id, category_root_name AS own,
           (SELECT list_sort(list(DISTINCT category_root_name)) FROM raw_products) AS levels
    FROM raw_products
)
SELECT row_id, [CAST(own = other AS INTEGER) FOR other IN levels[2:]] AS category_flags,
       CASE WHEN own <> levels[1] THEN 'category_root_name_' || own END AS flag_name
FROM levelled
