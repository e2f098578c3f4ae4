-- uses: typed_products, winsorize_and_log, capped_shop_metrics, canonical_origins, commonest_grades
SELECT row_id, product_id, product_name, product_url, category_id, category_name, category_root_name,
       w.price, w.original_price, w.discount_rate, w.quantity_sold, rating_average, w.review_count, is_return_policy,
       coalesce(is_freeship_xtra, 0) AS is_freeship_xtra, coalesce(is_authentic, 0) AS is_authentic,
       w.image_count, w.video_count, is_brand, coalesce(brand_name, 'Unknown') AS brand_name,
       if(t.origin IS NULL, coalesce((SELECT country FROM origin_aliases WHERE spelling = 'unknown'), 'Other'),
          o.origin) AS origin,
       coalesce(t.store_id, 0) AS store_id,
       coalesce(store_name, arg_min(store_name, row_id) OVER (PARTITION BY coalesce(t.store_id, 0)),
                'Unknown') AS store_name,
       ln(1 + s.store_review_count) AS store_review_count, ln(1 + s.total_follower) AS total_follower,
       coalesce(is_official, 0) AS is_official, s.cancel_by_seller_rate,
       coalesce(cancel_by_seller_rate_status,
                CASE WHEN s.cancel_by_seller_rate IS NOT NULL THEN (SELECT cancel_grade FROM commonest_grades) END,
                'Unknown') AS cancel_by_seller_rate_status,
       s.return_rate,
       coalesce(return_rate_status,
                CASE WHEN s.return_rate IS NOT NULL THEN (SELECT return_grade FROM commonest_grades) END,
                'Unknown') AS return_rate_status
FROM typed_products t
JOIN winsorize_and_log w USING (row_id)
JOIN capped_shop_metrics s USING (row_id)
JOIN canonical_origins o USING (row_id)
