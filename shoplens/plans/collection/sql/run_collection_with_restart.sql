-- uses: collect_listings, collect_product_details, collect_raw_products
SELECT 'shops' AS stage, count(*) AS row_count, count(DISTINCT product_id) AS products,
       count(is_brand) AS rows_with_detail, count(total_follower) AS rows_with_followers
FROM collect_raw_products
UNION ALL SELECT 'details', count(*), count(DISTINCT product_id), count(is_brand), 0 FROM collect_product_details
UNION ALL SELECT 'listings', count(*), count(DISTINCT product_id), 0, 0 FROM collect_listings
