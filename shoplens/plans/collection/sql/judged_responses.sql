-- Every delivered response of the five logs; doc is its body if the response is good, else null.
WITH logs AS (
    SELECT 'category_responses' AS endpoint, * FROM category_responses
    UNION ALL BY NAME SELECT 'listing_pages' AS endpoint, * FROM listing_pages
    UNION ALL BY NAME SELECT 'product_details' AS endpoint, * FROM product_details
    UNION ALL BY NAME SELECT 'shop_responses' AS endpoint, * FROM shop_responses
    UNION ALL BY NAME SELECT 'shop_performance' AS endpoint, * FROM shop_performance
), parsed AS (
    SELECT * EXCLUDE (body), CAST(CASE WHEN json_valid(body) THEN body END AS JSON) AS doc FROM logs
)
SELECT * REPLACE (CASE WHEN http_status = 200 AND json_type(doc) = 'OBJECT' AND len(json_keys(doc)) > 0
                  THEN doc END AS doc)
FROM parsed
