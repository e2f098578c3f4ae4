-- uses: typed_products
SELECT row_id, rating_average * ln(CASE WHEN review_count > -1 THEN 1 + review_count END) AS reputation_score,
       is_official + is_authentic + is_brand AS trust_level,
       review_count / nullif(coalesce(quantity_sold, 0) + 1, 0) AS review_to_sold_ratio,
       coalesce(store_review_count, 0) + coalesce(total_follower, 0) AS shop_potential,
       coalesce(image_count, 0) + coalesce(video_count, 0) AS total_visuals,
       if(original_price > price, original_price - price, 0) AS discount_amount,
       price / nullif(1 + avg(price) OVER (PARTITION BY category_root_name), 0) AS price_vs_category,
       if(video_count > 0, 1, 0) AS has_video
FROM typed_products
