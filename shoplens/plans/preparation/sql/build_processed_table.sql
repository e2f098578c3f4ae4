-- uses: clean_products, title_features, one_hot_categories
WITH frequent AS (
    SELECT country FROM (SELECT unnest(string_split(origin, ', ')) AS country FROM clean_products)
    WHERE country <> 'Other' GROUP BY country HAVING 50 * count(*) > (SELECT count(*) FROM raw_products)
), labelled AS (
    SELECT *, string_split(origin, ', ') AS countries,
           (SELECT coalesce(list(country ORDER BY country), []) FROM frequent) AS kept
    FROM clean_products
)
SELECT row_id, price, original_price, discount_rate, quantity_sold, rating_average, review_count, is_return_policy,
       is_freeship_xtra, is_authentic, image_count, video_count, is_brand, store_review_count, total_follower,
       is_official,
       rating_average * ln(1 + review_count) AS reputation_score, is_official + is_authentic + is_brand AS trust_level,
       review_count / (quantity_sold + 1) AS review_to_sold_ratio,
       coalesce(store_review_count, 0) + coalesce(total_follower, 0) AS shop_potential,
       coalesce(image_count, 0) + coalesce(video_count, 0) AS total_visuals,
       if(original_price > price, original_price - price, 0) AS discount_amount,
       price / (1 + avg(price) OVER (PARTITION BY category_root_name)) AS price_vs_category,
       if(video_count > 0, 1, 0) AS has_video, hot_keyword_count, name_length, name_word_count,
       CAST(len([c FOR c IN countries IF NOT list_contains(kept, c)]) AS INTEGER) AS others,
       category_flags, [CAST(list_contains(countries, c) AS INTEGER) FOR c IN kept] AS origin_flags
FROM labelled JOIN title_features USING (row_id) JOIN one_hot_categories USING (row_id)
