-- uses: accepted_records
SELECT record_id, CASE WHEN v[1] = floor(v[1]) THEN TRY_CAST(trim(t[1]) AS BIGINT) END AS product_id,
       t[2] AS product_name, t[3] AS product_url,
       CASE WHEN v[4] = floor(v[4]) THEN TRY_CAST(trim(t[4]) AS BIGINT) END AS category_id,
       t[5] AS category_name, t[6] AS category_root_name, v[7] AS price, v[8] AS original_price, v[9] AS discount_rate,
       v[10] AS quantity_sold, v[11] AS rating_average, v[12] AS review_count, v[13] AS is_return_policy,
       v[14] AS is_freeship_xtra, v[15] AS is_authentic, v[16] AS image_count, v[17] AS video_count, v[18] AS is_brand,
       t[19] AS brand_name, t[20] AS origin,
       CASE WHEN v[21] = floor(v[21]) THEN TRY_CAST(trim(t[21]) AS BIGINT) END AS store_id,
       t[22] AS store_name, v[23] AS store_review_count, v[24] AS total_follower, v[25] AS is_official,
       v[26] / if(bool_or(contains(t[26], '%')) OVER (), 100, 1) AS cancel_by_seller_rate,
       t[27] AS cancel_by_seller_rate_status,
       v[28] / if(bool_or(contains(t[28], '%')) OVER (), 100, 1) AS return_rate, t[29] AS return_rate_status
FROM accepted_records
