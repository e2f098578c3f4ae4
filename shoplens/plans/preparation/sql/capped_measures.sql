-- uses: numeric_values
-- One row per product row and capped measure: the value clipped to its percentiles, and as the analyses see it.
WITH filled AS (
    SELECT row_id, column_name, if(column_name = 'quantity_sold', coalesce(value, 0), value) AS value
    FROM numeric_values WHERE is_measure AND column_name <> 'rating_average'
), limits AS (
    SELECT column_name, quantile_cont(value, 0.01) AS low, quantile_cont(value, 0.99) AS high FROM filled
    GROUP BY column_name
)
SELECT row_id, column_name, CASE WHEN value < low THEN low WHEN value > high THEN high ELSE value END AS capped,
       if(column_name IN ('discount_rate', 'image_count'), capped, ln(1 + if(capped < 0, 0, capped))) AS tamed
FROM filled JOIN limits USING (column_name)
