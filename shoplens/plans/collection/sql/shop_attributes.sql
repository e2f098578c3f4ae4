-- uses: judged_responses
-- The attributes of every good shop response, each response once.
WITH sellers AS (
    SELECT DISTINCT store_id, product_id, spid, response_id, fetched_at, json_extract(doc, '$.data.seller') AS seller
    FROM judged_responses WHERE endpoint = 'shop_responses' AND doc IS NOT NULL
)
SELECT * EXCLUDE (seller),
       CASE WHEN json_type(seller, 'name') = 'VARCHAR' THEN seller ->> 'name' END AS store_name,
       TRY_CAST(CAST(json_extract(seller, 'review_count') AS VARCHAR) AS DOUBLE) AS store_review_count,
       TRY_CAST(CAST(json_extract(seller, 'total_follower') AS VARCHAR) AS DOUBLE) AS total_follower,
       CAST(nullif(CAST(json_extract(seller, 'is_official') AS VARCHAR), 'null')
            NOT IN ('false', '0', '0.0', '-0.0', '""', '[]', '{}') AS INTEGER) AS is_official
FROM sellers
