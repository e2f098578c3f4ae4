-- uses: shop_attributes, parse_shop_performance
WITH shops AS (
    SELECT store_id, store_name, store_review_count, total_follower, is_official
    FROM shop_attributes
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT * FROM shops FULL JOIN parse_shop_performance USING (store_id)
