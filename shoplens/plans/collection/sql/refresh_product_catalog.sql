-- uses: typed_products, detail_attributes
WITH known AS (
    SELECT * FROM typed_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY crawled_at DESC, row_id DESC) = 1
), updates AS (
    SELECT * FROM detail_attributes
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT product_id,
       CASE WHEN k.row_id IS NULL THEN 'inserted' WHEN u.fetched_at > k.crawled_at THEN 'updated'
            ELSE 'kept' END AS action,
       k.product_name, k.price AS previous_price,
       if(action = 'kept', k.price, u.price) AS price,
       if(action = 'kept', k.quantity_sold, u.quantity_sold) AS quantity_sold,
       if(action = 'kept', k.rating_average, u.rating_average) AS rating_average,
       if(action = 'kept', k.review_count, u.review_count) AS review_count,
       if(action = 'kept', k.store_id, u.store_id) AS store_id
FROM known k FULL JOIN updates u USING (product_id)
