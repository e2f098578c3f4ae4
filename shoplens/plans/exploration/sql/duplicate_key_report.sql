SELECT key_column, key_value, count(*) AS occurrences, count(*) - 1 AS repeats, min(row_id) AS first_row_id
FROM (SELECT 'product_id' AS key_column, CAST(product_id AS VARCHAR) AS key_value, row_id FROM raw_products
      UNION ALL SELECT 'product_url', product_url, row_id FROM raw_products)
GROUP BY key_column, key_value HAVING count(*) > 1
