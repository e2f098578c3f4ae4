-- uses: numeric_values
WITH scaled AS (
    SELECT row_id, column_name,
           if(min(value) OVER own < max(value) OVER own, (value - avg(value) OVER own) / stddev_pop(value) OVER own,
              value - value) AS z
    FROM numeric_values WHERE is_measure WINDOW own AS (PARTITION BY column_name)
)
SELECT * FROM scaled
PIVOT (max(z) FOR column_name IN ('price', 'original_price', 'discount_rate', 'quantity_sold', 'rating_average',
                                  'review_count',
                                  'image_count', 'video_count', 'store_review_count', 'total_follower'))
