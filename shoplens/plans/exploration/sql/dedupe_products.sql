SELECT row_id, product_id, product_name, product_url, category_id, store_id,
       if(product_id IS NULL, 1, count(*) OVER (PARTITION BY product_id)) AS copies
FROM raw_products
QUALIFY product_id IS NULL OR row_id = min(row_id) OVER (PARTITION BY product_id)
