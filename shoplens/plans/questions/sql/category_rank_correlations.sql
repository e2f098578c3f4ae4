-- uses: analysed_products
-- Per root category with more than 30 rows and factor: the rank correlation with sales, and the line of sales.
WITH points AS (
    SELECT category_root_name, sales, unnest(['price', 'discount_rate']) AS factor, unnest([price, discount_rate]) AS x
    FROM analysed_products
), sizeable AS (
    SELECT category_root_name, factor, count(*) AS row_count FROM points GROUP BY ALL HAVING count(*) > 30
), ranked AS (
    SELECT *, rank() OVER (own ORDER BY x) - rank() OVER (own ORDER BY x DESC) AS rank_x,
           rank() OVER (own ORDER BY sales) - rank() OVER (own ORDER BY sales DESC) AS rank_y
    FROM points WHERE x IS NOT NULL WINDOW own AS (PARTITION BY category_root_name, factor)
)
SELECT category_root_name, factor, row_count, count(x) AS n,
       CASE WHEN max(rank_x) > 0 AND max(rank_y) > 0 THEN corr(rank_x, rank_y) END AS rho,
       CASE WHEN max(rank_x) > 0 THEN regr_slope(sales, x) END AS slope,
       CASE WHEN max(rank_x) > 0 THEN regr_intercept(sales, x) END AS intercept
FROM sizeable LEFT JOIN ranked USING (category_root_name, factor)
GROUP BY category_root_name, factor, row_count
