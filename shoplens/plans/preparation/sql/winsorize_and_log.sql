-- uses: capped_measures
SELECT * FROM (SELECT row_id, column_name, tamed FROM capped_measures)
PIVOT (max(tamed) FOR column_name IN ('price', 'original_price', 'discount_rate', 'quantity_sold', 'review_count',
                                      'image_count', 'video_count', 'store_review_count', 'total_follower'))
