-- uses: displayed_values
WITH ranges AS (
    SELECT column_name, quantile_cont(value, 0.5) AS middle,
           min(shown) - if(min(shown) = max(shown), 0.5, 0) AS low,
           max(shown) + if(min(shown) = max(shown), 0.5, 0) AS high
    FROM displayed_values GROUP BY column_name
), counts AS (
    SELECT column_name, least(floor(20 * (shown - low) / (high - low)), 19) AS bin, count(*) AS n
    FROM displayed_values JOIN ranges USING (column_name) GROUP BY ALL
)
SELECT column_name, CAST(bin AS INTEGER) AS bin,
       low + bin * (high - low) / 20 AS bin_low, low + (bin + 1) * (high - low) / 20 AS bin_high, coalesce(n, 0) AS n,
       if(column_name IN ('rating_average', 'discount_rate', 'image_count', 'video_count'), middle,
          ln(1 + greatest(middle, 0))) AS median_marker
FROM (SELECT *, unnest(range(20)) AS bin FROM ranges) LEFT JOIN counts USING (column_name, bin)
