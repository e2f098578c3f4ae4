-- One row: the most frequent value of each grade column.
SELECT (SELECT cancel_by_seller_rate_status FROM raw_products WHERE cancel_by_seller_rate_status IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS cancel_grade,
       (SELECT return_rate_status FROM raw_products WHERE return_rate_status IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS return_grade
