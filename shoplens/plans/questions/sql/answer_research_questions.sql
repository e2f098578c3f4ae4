-- uses: origin_rankings, visuals_sales_correlation, price_sensitivity_by_category, official_store_effect
-- uses: keyword_rating_impact, follower_sales_trend, title_length_optimum
WITH candidates AS (
    SELECT 1 AS question, country AS subject, CAST(products AS DOUBLE) AS value FROM origin_rankings
    UNION ALL SELECT 2, x_name, r FROM visuals_sales_correlation WHERE y_name = 'quantity_sold'
    UNION ALL SELECT 3, category_root_name, rho FROM price_sensitivity_by_category
    UNION ALL SELECT 4, category_group,
    max(median_sold) FILTER (is_official = 1) - max(median_sold) FILTER (is_official = 0)
              FROM official_store_effect GROUP BY category_group
    UNION ALL SELECT 5, keyword, impact FROM keyword_rating_impact
), winners AS (
    SELECT * FROM candidates WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY question
                               ORDER BY round(if(question IN (2, 3), abs(value), value), 12) DESC, subject) = 1
)
SELECT * FROM (SELECT unnest([1, 2, 3, 4, 5]) AS question) LEFT JOIN winners USING (question)
UNION ALL SELECT 6, 'slope', max(slope) FROM follower_sales_trend
UNION ALL SELECT 7, 'vertex', vertex FROM title_length_optimum
