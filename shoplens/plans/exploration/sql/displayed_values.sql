-- uses: numeric_values
-- The non-null values of the measures, as given and on the scale on which they are shown.
SELECT column_name, value,
       if(column_name IN ('rating_average', 'discount_rate', 'image_count', 'video_count'), value,
          ln(1 + greatest(value, 0))) AS shown
FROM numeric_values WHERE is_measure AND value IS NOT NULL
