-- uses: typed_products
WITH newest AS (
    SELECT category_id, product_id, row_id, coalesce(quantity_sold, 0) AS quantity_sold
    FROM typed_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY category_id, product_id ORDER BY crawled_at DESC, row_id DESC) = 1
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY quantity_sold DESC,
                                      product_id) AS INTEGER) AS sales_rank
    FROM newest
)
SELECT category_id, sales_rank, (sales_rank + 39) // 40 AS page, product_id, row_id, quantity_sold
FROM ranked WHERE sales_rank <= 120
