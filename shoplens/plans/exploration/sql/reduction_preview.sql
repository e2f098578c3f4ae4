-- uses: explore_products
SELECT column_name, kind,
       column_name IN ('product_id', 'product_url', 'category_id', 'category_name', 'brand_name', 'store_id',
                       'store_name', 'cancel_by_seller_rate', 'cancel_by_seller_rate_status', 'return_rate',
                       'return_rate_status') AS is_dropped,
       missing, distinct_values, mean, std, minimum, maximum
FROM explore_products
