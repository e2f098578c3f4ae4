-- uses: numeric_values
WITH filled AS (
    SELECT row_id, crawled_at >= TIMESTAMP '2024-03-25' AS is_new, column_name,
           if(column_name = 'quantity_sold', coalesce(value, 0), value) AS value
    FROM numeric_values JOIN raw_products USING (row_id) WHERE is_measure AND column_name <> 'rating_average'
), limits AS (
    SELECT column_name, quantile_cont(value, 0.01) FILTER (NOT is_new) AS low,
           quantile_cont(value, 0.99) FILTER (NOT is_new) AS high
    FROM filled GROUP BY column_name
), tamed AS (
    SELECT row_id, is_new, column_name,
           CASE WHEN value < low THEN low WHEN value > high THEN high ELSE value END AS capped,
           coalesce(if(column_name IN ('discount_rate', 'image_count'), capped, ln(1 + greatest(capped, 0))), 0) AS x
    FROM filled JOIN limits USING (column_name)
), ranges AS (
    SELECT column_name, min(x) AS low, max(x) AS high FROM tamed WHERE NOT is_new AND column_name <> 'quantity_sold'
    GROUP BY column_name
), scaled AS (
    SELECT row_id, is_new, column_name, coalesce((x - low) / if(high > low, high - low, 1), x) AS x
    FROM tamed LEFT JOIN ranges USING (column_name)
)
SELECT * FROM scaled
PIVOT (max(x) FOR column_name IN ('price', 'original_price', 'discount_rate', 'quantity_sold', 'review_count',
                                  'image_count', 'video_count', 'store_review_count', 'total_follower'))
