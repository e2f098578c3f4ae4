-- uses: judged_responses
-- The attributes of every good detail response, each response once. Only a JSON number's text casts to a number.
WITH docs AS (
    SELECT DISTINCT response_id, fetched_at, product_id, spid, doc,
           ['null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}'] AS empties
    FROM judged_responses WHERE endpoint = 'product_details' AND doc IS NOT NULL
), parts AS (
    SELECT *,
           nullif(CAST(json_extract(doc, '$.tracking_info.amplitude.is_freeship_xtra') AS VARCHAR), 'null') AS freeship,
           nullif(CAST(json_extract(doc, '$.tracking_info.amplitude.is_authentic') AS VARCHAR), 'null') AS authentic,
           [json_extract(doc, '/' || k) FOR k IN json_keys(doc) IF contains(lower(k), 'video_url')] AS videos,
           [a FOR a IN json_extract(doc, '$.specifications[*].attributes[*]')
              IF json_extract_string(a, 'code') = 'origin'][1] AS origin_attribute
    FROM docs
)
SELECT product_id, spid, response_id, fetched_at,
       TRY_CAST(CAST(json_extract(doc, 'price') AS VARCHAR) AS DOUBLE) AS price,
       TRY_CAST(CAST(json_extract(doc, 'original_price') AS VARCHAR) AS DOUBLE) AS original_price,
       TRY_CAST(CAST(json_extract(doc, 'discount_rate') AS VARCHAR) AS DOUBLE) AS discount_rate,
       TRY_CAST(CAST(json_extract(doc, 'all_time_quantity_sold') AS VARCHAR) AS DOUBLE) AS quantity_sold,
       TRY_CAST(CAST(json_extract(doc, 'rating_average') AS VARCHAR) AS DOUBLE) AS rating_average,
       TRY_CAST(CAST(json_extract(doc, 'review_count') AS VARCHAR) AS DOUBLE) AS review_count,
       CASE WHEN json_type(doc, 'return_policy') <> 'NULL' THEN 1 ELSE 0 END AS is_return_policy,
       CAST(NOT list_contains(empties, freeship) AS INTEGER) AS is_freeship_xtra,
       CAST(NOT list_contains(empties, authentic) AS INTEGER) AS is_authentic,
       CAST(coalesce(json_array_length(doc, 'images'), 0) AS INTEGER) AS image_count,
       CAST(coalesce(list_sum([CASE WHEN json_type(v) = 'ARRAY' THEN json_array_length(v)
                                    WHEN list_contains(empties, CAST(v AS VARCHAR)) THEN 0 ELSE 1 END
                               FOR v IN videos]), 0) AS INTEGER) AS video_count,
       CASE WHEN NOT list_contains(empties, CAST(json_extract(doc, 'brand') AS VARCHAR)) THEN 1 ELSE 0 END AS is_brand,
       CASE WHEN json_type(doc, '$.brand.name') = 'VARCHAR' THEN doc ->> '$.brand.name' END AS brand_name,
       CASE WHEN json_type(origin_attribute, 'value') = 'VARCHAR'
            THEN nullif(origin_attribute ->> 'value', '') END AS origin,
       CASE WHEN json_type(doc, '$.current_seller.id') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.current_seller.id' AS BIGINT) END AS store_id
FROM parts
