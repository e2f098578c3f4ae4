-- uses: typed_products, commonest_grades
SELECT row_id, coalesce(brand_name, 'Unknown') AS brand_name, coalesce(origin, 'Unknown') AS origin,
       coalesce(store_name,
                CASE WHEN store_id IS NOT NULL THEN arg_min(store_name, row_id) OVER (PARTITION BY store_id) END,
                'Unknown') AS store_name,
       coalesce(cancel_by_seller_rate_status,
                CASE WHEN cancel_by_seller_rate IS NOT NULL THEN (SELECT cancel_grade FROM commonest_grades) END,
                'Unknown') AS cancel_by_seller_rate_status,
       coalesce(return_rate_status,
                CASE WHEN return_rate IS NOT NULL THEN (SELECT return_grade FROM commonest_grades) END,
                'Unknown') AS return_rate_status
FROM typed_products
