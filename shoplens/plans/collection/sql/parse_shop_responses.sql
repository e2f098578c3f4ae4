-- uses: shop_attributes
SELECT * EXCLUDE (response_id, fetched_at)
FROM shop_attributes
QUALIFY row_number() OVER (PARTITION BY store_id, product_id, spid ORDER BY fetched_at DESC, response_id DESC) = 1
