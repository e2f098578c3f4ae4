SELECT row_id, product_id, nullif(COLUMNS('^product_(name|url)$'), ''), category_id,
       nullif(COLUMNS('^category.*name$'), ''),
       CASE WHEN isfinite(COLUMNS('price|discount_rate|quantity_sold|rating_average|^review_count'))
            THEN COLUMNS('price|discount_rate|quantity_sold|rating_average|^review_count') END,
       is_return_policy, is_freeship_xtra, is_authentic, image_count, video_count, is_brand,
       nullif(COLUMNS('^(brand_name|origin)$'), ''), store_id, nullif(store_name, '') AS store_name,
       CASE WHEN isfinite(COLUMNS('store_review_count|total_follower'))
            THEN COLUMNS('store_review_count|total_follower') END,
       is_official, nullif(COLUMNS('^(cancel_by_seller|return)_rate'), '')
FROM raw_products
