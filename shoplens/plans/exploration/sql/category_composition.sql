SELECT category_root_name, count(*) AS row_count, count(DISTINCT product_id) AS products,
       count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category_root_name) AS INTEGER) AS size_rank
FROM raw_products GROUP BY category_root_name
