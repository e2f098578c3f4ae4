-- uses: typed_products, winsorize_and_log, capped_measures
-- The products as the questions see them: sales on the log scale, sold in units.
SELECT row_id, category_root_name, product_name, rating_average, w.price, w.discount_rate, w.image_count, w.video_count,
       w.quantity_sold AS sales, greatest(c.capped, 0) AS sold,
       CAST(coalesce(is_official, 0) AS INTEGER) AS is_official,
       coalesce(w.image_count, 0) + coalesce(w.video_count, 0) AS total_visuals,
       if(w.video_count > 0, 1, 0) AS has_video,
       len(regexp_extract_all(coalesce(product_name, ''), '[^\s\v\x{85}\pZ]+')) AS words
FROM typed_products JOIN winsorize_and_log w USING (row_id) JOIN capped_measures c USING (row_id)
WHERE c.column_name = 'quantity_sold'
