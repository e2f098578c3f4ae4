-- uses: collect_product_details, parse_shop_responses, parse_shop_performance
SELECT d.* EXCLUDE (spid, page, list_position),
       nullif(s.store_name, '') AS store_name, s.store_review_count, s.total_follower, s.is_official,
       nullif(p.cancel_by_seller_rate, '') AS cancel_by_seller_rate,
       nullif(p.cancel_by_seller_rate_status, '') AS cancel_by_seller_rate_status,
       nullif(p.return_rate, '') AS return_rate,
       nullif(p.return_rate_status, '') AS return_rate_status,
       d.page, d.list_position
FROM collect_product_details d
LEFT JOIN parse_shop_responses s ON s.store_id = d.store_id AND s.product_id = d.product_id AND s.spid = d.spid
LEFT JOIN parse_shop_performance p ON p.store_id = s.store_id
