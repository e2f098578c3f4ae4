-- uses: sales_by_visual_bins, keyword_rating_impact, price_sensitivity_by_category
WITH entries AS (
    SELECT variable AS chart, CAST(bin AS DOUBLE) AS rank, median AS value,
           CASE WHEN variable = 'video_count' THEN ['0', '1', '2+'][bin + 1]
                ELSE if(bin = 0, '0', replace(printf('%.3f', bin_low), '.000', ''))
                     || '–' || replace(printf('%.3f', bin_high), '.000', '') END AS label
    FROM sales_by_visual_bins
    UNION ALL
    SELECT 'keywords', -round(impact, 9), impact, upper(keyword[1]) || keyword[2:] FROM keyword_rating_impact
    UNION ALL
    SELECT if(abs(rho) >= 0.3, 'strong_price', 'weak_price'), place, rho, category_root_name
    FROM price_sensitivity_by_category WHERE rho IS NOT NULL
)
SELECT chart, CAST(row_number() OVER (PARTITION BY chart ORDER BY rank NULLS LAST, label) AS INTEGER) AS place,
       label, value, chart <> 'weak_price' OR place > 7 AS is_shown
FROM entries
